"""Near duplicates by MinHash with tensored banding, confirmed on full shingle sets.

A banding table needs a key of several minhashes, and many tables are needed to miss
next to nothing. Here two small collections of short keys are computed, and every pair
of one key from each makes the key of a table: ``k * k`` tables from ``2 * k`` keys.
Two documents that meet in a table are candidates.

Documents that share a table key are gathered around the smallest of them, the head. A
neighbourhood is compared on full sets, in blocks of bounded size that each hold the head
too. Documents that this links with the head need no comparison with each other any more;
the rest, usually few, are compared with all blocks. So a group of many million copies is
spread over many tasks, its texts are read a few times only, and no link is lost. A block
returns one link for each document at most. Documents with equal sets are one document
until the end.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.llm.components import components
from adstar.llm.words import WordTable, ascii_words, hashes, in_slices, mixed, shingle_hashes, word_hash
from adstar.session import stage

#: Minhashes in each half of a table key.
HALF_KEY = 3
#: Accepted share of missed pairs among those exactly at the threshold.
MISSED = 1e-3
#: Short keys of the first collection whose tables a task handles together.
KEYS_AT_A_TIME = 3
#: Documents and shingles in a block; a task compares two blocks.
BLOCK_DOCUMENTS = 500
BLOCK_SHINGLES = 1_000_000
#: Shingles in more documents of a block than this are counted by a matrix product.
COMMON = 24


def half_keys(threshold_percent: int) -> int:
    """Short keys that each collection needs to miss at most ``MISSED`` of the pairs at the threshold."""
    unequal = 1 - (threshold_percent / 100) ** HALF_KEY
    return math.ceil(math.log(MISSED / 2) / math.log(unequal))


def shingle_set(text: str | None, size: int, table: WordTable) -> np.ndarray:
    """Sorted distinct shingles of a whole text; with fewer words than ``size``, all of them as one."""
    return np.unique(shingle_hashes(hashes(ascii_words(text), table), size))


def signatures(docs: DataFrame, size: int, keys: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, keys``: the set's size, its 128-bit fingerprint and short keys."""
    factors = np.random.default_rng(7).integers(1, 2 ** 63, 2 * keys * HALF_KEY).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches):
        table = WordTable(word_hash)
        for batch in in_slices(batches):
            rows = []
            for text in batch["text"]:
                found = shingle_set(text, size, table)
                if not len(found):
                    rows.append((0, 0, 0, None))
                    continue
                least = np.full(len(factors), np.iinfo(np.uint64).max)
                for k in range(0, len(found), 10_000):
                    least = np.minimum(least, (found[k:k + 10_000, None] * factors).min(axis=0))
                parts = mixed(least).reshape(-1, HALF_KEY)
                short = mixed(parts[:, 0] + mixed(parts[:, 1] + mixed(parts[:, 2])))
                rows.append((len(found), int(mixed(found).sum().view(np.int64)),
                             int(np.bitwise_xor.reduce(found * factors[0]).view(np.int64)), short.view(np.int64)))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "keys"])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>")


def neighbourhoods(sets: DataFrame, keys: int) -> DataFrame:
    """``head, member, n_shingles`` of all documents that share a table key with a smaller one, heads included.

    Each key's smallest and largest id are aggregated before the shuffle. Few keys have more
    than one document, and a key that many share is split by the skew-join rule.
    """
    def expand(first: int) -> DataFrame:
        """Keys of the tables that start with some of the first collection's short keys."""
        own = F.slice("keys", first + 1, min(KEYS_AT_A_TIME, keys - first))
        table_keys = F.flatten(F.transform(own, lambda a, i: F.transform(
            F.slice("keys", keys + 1, keys), lambda b, j: F.xxhash64(a, b, (i + first) * keys + j))))
        return sets.select("doc_id", F.explode(table_keys).alias("key"))

    # nearly all keys are distinct, so a task that aggregated all tables' keys would fill its memory with them
    expanded = reduce(DataFrame.unionByName, map(expand, range(0, keys, KEYS_AT_A_TIME)))
    shared = stage(expanded.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"))
                   .where("head <> last").select("key", "head"), "shared-keys")
    met = expanded.join(shared, "key").select("head", F.col("doc_id").alias("member")).distinct()
    return stage(met.join(sets.select(F.col("doc_id").alias("member"), "n_shingles"), "member")
                 .select("head", "member", "n_shingles"), "neighbourhoods")


def block_count() -> Column:
    return F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def with_heads(near: DataFrame, large: DataFrame) -> DataFrame:
    """``head, member, first, second``: neighbourhoods dealt into blocks, each with the head.

    ``large`` holds ``head, blocks`` of the neighbourhoods that one task can't compare.
    """
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.when(F.col("member") == F.col("head"), F.sequence(F.lit(0), blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("member"), blocks).cast("int")))
    return near.join(large, "head", "left").select("head", "member", F.explode(own).alias("first"), F.lit(0).alias("second"))


def rest_with_all(near: DataFrame, large: DataFrame, links: DataFrame) -> DataFrame:
    """``head, member, first, second``: pairs of blocks with every pair that includes a document not linked with the head."""
    done = links.where("root = head").select("head", F.col("node").alias("member"), F.lit(1).alias("done"))
    members = stage(near.where("member <> head").join(large.select("head"), "head").join(done, ["head", "member"], "left")
                    .withColumn("rest", F.col("done").isNull()).drop("done"), "large-neighbourhoods")
    counts = stage(members.groupBy("head", "rest").agg(block_count().alias("blocks")).groupBy("head")
                   .agg(F.sum(F.when(F.col("rest"), F.col("blocks")).otherwise(0)).cast("int").alias("rest_blocks"),
                        F.sum("blocks").cast("int").alias("blocks")).where("rest_blocks > 0"), "rest-blocks")
    # the blocks of the rest come first
    within = F.pmod(F.xxhash64("member"), F.when(F.col("rest"), F.col("rest_blocks")).otherwise(F.col("blocks") - F.col("rest_blocks")))
    own = F.when(F.col("rest"), within).otherwise(F.col("rest_blocks") + within).cast("int")
    partners = F.when(F.col("blocks") == 1, F.array(F.lit(0))).when(
        F.col("rest"), F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own"))).otherwise(
        F.sequence(F.lit(0), F.col("rest_blocks") - 1))
    return (members.join(counts, "head").withColumn("own", own).select("head", "member", "own", F.explode(partners).alias("other"))
            .select("head", "member", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """``counts[i, j]``: shingles that the i-th and j-th set share."""
    count = len(sets)
    shingles = np.concatenate(sets)
    owners = np.repeat(np.arange(count), [len(s) for s in sets])
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    sizes = np.diff(np.append(starts, len(shingles)))
    counts = np.zeros(count * count)
    wide = np.flatnonzero(sizes > COMMON)
    for k in range(0, len(wide), 4_000):
        columns = wide[k:k + 4_000]
        present = np.zeros((count, len(columns)), np.float32)
        for column, run in enumerate(columns):
            present[owners[starts[run]:starts[run] + sizes[run]], column] = 1
        counts += (present @ present.T).ravel()
    narrow = np.repeat(sizes <= COMMON, sizes)
    shingles, owners = shingles[narrow], owners[narrow]
    for apart in range(1, COMMON):
        same = np.flatnonzero(shingles[apart:] == shingles[:-apart])
        if not len(same):
            break
        pairs = np.bincount(owners[same] * count + owners[same + apart], minlength=count * count)
        counts += pairs + pairs.reshape(count, count).T.ravel()
    return counts.reshape(count, count)


def linked(ids: np.ndarray, sets: list[np.ndarray], threshold_percent: int) -> list[tuple[int, int]]:
    """Links ``(id, smallest id)`` that join all sets whose similarity reaches the threshold."""
    order = np.argsort(ids)
    ids, sets = ids[order], [sets[k] for k in order]
    sizes = np.array([len(s) for s in sets])
    shared = shared_counts(sets)
    near = 100 * shared >= threshold_percent * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(near, True)
    root = np.arange(len(ids))
    while True:
        least = np.where(near, root[None, :], len(ids)).min(axis=1)
        least = least[least]
        if (least == root).all():
            return [(int(ids[k]), int(ids[r])) for k, r in enumerate(root) if k != r]
        root = least


def near_duplicates(docs: DataFrame, size: int = 5, threshold_percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked when ``100 * shared >= threshold_percent * union`` of their sets of
    ``size``-word shingles. ``component_id`` is the smallest ``doc_id`` that links lead to, and
    that document is the one kept. Documents without words, missing texts among them, are linked
    with nothing. A row without ``doc_id`` has no component and is kept. Repeated rows of a
    document are all returned.
    """
    keys = half_keys(threshold_percent)
    signed = stage(signatures(docs, size, keys), "signatures")
    sets = stage(signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
                 .groupBy("set_a", "set_b", "n_shingles")
                 .agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys")), "distinct-sets")

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("member")
        table = WordTable(word_hash)
        found = linked(group["member"].to_numpy(), [shingle_set(t, size, table) for t in group["text"]], threshold_percent)
        return pd.DataFrame(found, columns=["node", "root"], dtype="int64").assign(head=key[0])

    texts = docs.select(F.col("doc_id").alias("member"), "text")

    def links_of(blocks: DataFrame) -> DataFrame:
        return stage(blocks.join(texts, "member").groupBy("head", "first", "second")
                     .applyInPandas(compare, "node long, root long, head long"), "block-links")

    near = neighbourhoods(sets, keys)
    large = stage(near.groupBy("head").agg(block_count().alias("blocks")).where("blocks > 2"), "large-heads")
    links = links_of(with_heads(near, large))
    if not large.isEmpty():
        links = links.unionByName(links_of(rest_with_all(near, large, links)))
    links = links.select("node", "root")
    roots = components(links)
    of_sets = (sets.join(roots, sets["doc_id"] == roots["node"], "left")
               .select("set_a", "set_b", "n_shingles", F.coalesce("root", "doc_id").alias("_root")))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("_root", "doc_id"))
    return (signed.drop("keys").join(of_sets, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))
