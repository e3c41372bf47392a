"""Operations for preparing text corpora: each module holds one operator over a documents table.

``adstar.llm.jobs`` applies them to stored tables.
"""
