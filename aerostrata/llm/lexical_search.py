"""Ranked search: the documents whose words match a query best.

A term counts the more, the fewer documents hold it, the more often a document
repeats it and the shorter the document is. Two passes over the documents are
made: one for the statistics of the whole collection, one in which every shard of
documents is indexed and searched for all queries, best candidates first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.llm.k2_treap import K2Treap
from aerostrata.llm.words import words_of

BLOCK_BYTES = 1 << 22  # of queries searched at once
ALL_DOCUMENTS, ALL_TERMS = -1, -2  # stand for terms in the table of counts


class Postings(NamedTuple):
    """How often (``times``) a text holds a searched term, and each text's length."""

    row: np.ndarray
    term: np.ndarray
    times: np.ndarray
    n_words: np.ndarray


def postings_of(texts: pa.Array, terms: pa.Array) -> Postings:
    words = words_of(texts)
    searched = pc.index_in(words.distinct, terms).fill_null(-1).to_numpy(zero_copy_only=False)
    n_words = np.diff(words.ends)
    term = searched[words.numbers]
    key = (np.repeat(np.arange(len(n_words)), n_words) * len(terms) + term)[term >= 0]
    key, times = np.unique(key, return_counts=True)
    return Postings(key // max(len(terms), 1), key % max(len(terms), 1), times, n_words)


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(times: np.ndarray, n_words: np.ndarray, documents: int, words: int) -> np.ndarray:
    """A term's part of a document's score, before its weight, in millionths."""
    length = 100 - 90 + (90 * n_words * documents) // words
    return (1_000_000_000 * times) // (1000 * times + 8 * length)


def _counts(docs: DataFrame, terms: pa.Array) -> dict[int, int]:
    """The number of documents that hold each term (by its number), of documents
    with any term, and of all their words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, words = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            found = postings_of(batch["text"], terms)
            holding += np.bincount(found.term, minlength=len(terms))
            documents += int((found.n_words > 0).sum())
            words += int(found.n_words.sum())
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({
            "term": np.concatenate([held, [ALL_DOCUMENTS, ALL_TERMS]]).astype(np.int64),
            "n": np.concatenate([holding[held], [documents, words]]).astype(np.int64)})

    counted = docs.select("text").mapInArrow(count, "term long, n long")
    return {row["term"]: row["n"] for row in counted.groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator()}


def _best(docs: DataFrame, queries: pa.Array, k: int) -> DataFrame:
    """Each partition's best documents (``id``, ``score``) for every query (``query``,
    its place among ``queries``)."""
    words = words_of(queries)
    terms = words.distinct
    counts = _counts(docs, terms)
    documents, all_words = counts.get(ALL_DOCUMENTS, 0), counts.get(ALL_TERMS, 0)
    holding = np.array([counts.get(term, 0) for term in range(len(terms))], np.int64)
    weight = np.array([term_weight(documents, n) for n in holding.tolist()], np.int64)
    # Frequent terms first: then the cells of rare ones are mostly empty.
    row_of = np.empty(len(terms), np.int64)
    row_of[np.argsort(-holding)] = np.arange(len(terms))
    asked = [np.unique(words.numbers[a:b]) for a, b in zip(words.ends[:-1], words.ends[1:])]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(asked)
        for batch in batches:
            found = postings_of(batch["text"], terms)
            if not found.row.size:
                continue
            ids = batch["id"].to_numpy(zero_copy_only=False)
            treap = K2Treap(row_of[found.term], found.row,
                            impacts(found.times, found.n_words[found.row], documents, all_words))
            here = np.bincount(found.term, minlength=len(terms)) > 0
            for query, own in enumerate(asked):
                own = own[here[own]]
                if own.size:
                    known, reached = best[query]
                    column, score = treap.search(row_of[own], weight[own], k,
                                                 int(reached.min()) if len(reached) == k else 1)
                    known, reached = np.append(known, ids[column]), np.append(reached, score)
                    top = np.lexsort((known, -reached))[:k]
                    best[query] = known[top], reached[top]
        yield pa.RecordBatch.from_pydict({
            "query": np.repeat(np.arange(len(best)), [len(known) for known, _ in best]),
            "id": np.concatenate([none, *(known for known, _ in best)]),
            "score": np.concatenate([none, *(reached for _, reached in best)])})

    return docs.mapInArrow(search, "query long, id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id",
                     query_id: str = "item_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query.

    Returns the query's id, ``rank`` from 1, the document's id and its ``score``;
    equal scores rank by ascending document id. Both tables name their text
    ``text_col``; null and empty texts have no terms, so such queries get no rows.
    Repeated documents rank one by one, repeated queries each get their own rows.
    Document ids are integers; documents without one are not searched. Other
    columns are ignored.

    Queries are searched in blocks of about ``block_bytes`` of text, each sent to
    all tasks; there is one block unless the queries are more.
    """
    docs = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"),
                                                        F.col(text_col).alias("text"))
    queries = queries.select(F.col(query_id).alias("query_id"), F.col(text_col).alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    out = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        ranked = _best(docs, part["text"].combine_chunks(), k).withColumn("rank", F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame(
            part.select(["query_id"]).append_column("query", pa.array(range(part.num_rows), pa.int64())))
        found = ranked.join(F.broadcast(names), "query").select(
            F.col("query_id").alias(query_id), "rank", F.col("id").alias(doc_id), "score")
        out = found if out is None else out.unionByName(found)
    return out
