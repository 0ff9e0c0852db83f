import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scorelake.llm import search
from scorelake.llm.search import SearchIndex
from scorelake.llm.tasks import to_record_batch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    tokenize_normalized,
)


def brute_force_search(texts, queries, k):
    term_freqs = [Counter(tokenize_normalized(text)) for text in texts]
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    doc_freqs = Counter(term for tf in term_freqs for term in tf)

    def compute_bm25(query_terms, tf):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        idf = {
            term: math.log1p(
                (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in query_terms & set(tf)
        }
        return round(
            sum(
                weight * tf[term] * 2.2 / (tf[term] + length_norm)
                for term, weight in idf.items()
            ),
            6,
        )

    for query_id, query_terms in enumerate(
        set(tokenize_normalized(text)) for text in queries
    ):
        ranked = sorted(
            (-compute_bm25(query_terms, tf), doc_id)
            for doc_id, tf in enumerate(term_freqs)
            if query_terms & set(tf)
        )
        yield from (
            (query_id, rank, doc_id, pytest.approx(-neg_score))
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(("k", "shards"), [(10, 1), (3, 8)])
def test_top_k_hits_match_brute_force_bm25(spark, monkeypatch, k, shards):
    monkeypatch.setattr(search, "QUERY_BLOCK_TERMS", 2000)
    monkeypatch.setattr(search, "_FIRST_WAVE_FILES", 3)
    generator = TextGenerator(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generator.text(generator.random.randint(1, 9)) for _ in range(500)),
        *[generator.text()] * 60,
    ]
    generator.random.shuffle(texts)
    queries = [*EDGE_CASE_TEXTS, *texts[::12], *generator.vocabulary[:5], "nowhere"]

    index = SearchIndex.build(make_documents(spark, texts).repartition(shards))
    hits_df = index.search(
        make_documents(spark, queries).withColumnRenamed("doc_id", "query_id"), k
    )
    assert sorted(map(tuple, hits_df.collect())) == list(
        brute_force_search(texts, queries, k)
    )


def test_query_without_score_threshold_does_not_sort_whole_shard(monkeypatch):
    generator = TextGenerator(8)
    sort_sizes = []
    original_ranks = search._ranks
    texts = [generator.text(generator.random.randint(1, 9)) for _ in range(1001)]
    docs = to_record_batch(doc_id=np.arange(len(texts)), text=pa.array(texts))
    (shard,), (query,) = search._index_batches([docs]), search._tokenize_queries(
        [docs[:1]]
    )
    _, doc_lengths, terms, doc_freqs, *_ = search._unpack_arrays(
        search._SHARD_ARRAYS, shard
    )
    query_doc_freqs = doc_freqs[np.searchsorted(terms, query["term"].to_numpy())]
    idf = np.log1p((len(texts) - query_doc_freqs + 0.5) / (query_doc_freqs + 0.5))
    weighted_terms = to_record_batch(term=query["term"], weight=idf).to_pylist()
    (query_block,) = search._block(
        pa.table({"query_id": [0], "score": [0.0], "terms": [weighted_terms]})
    ).to_batches()

    def spy_ranks(groups, *sort_keys):
        sort_sizes.append(len(groups))
        return original_ranks(groups, *sort_keys)

    monkeypatch.setattr(search, "_ranks", spy_ranks)
    hits = (
        search._Shard(shard, search._RankingParams(3, 1.2, 0.75, doc_lengths.mean()))
        .search(query_block)
        .to_pydict()
    )
    expected = {
        doc_id: score for _, _, doc_id, score in brute_force_search(texts, texts[:1], 3)
    }
    assert dict(zip(hits["doc_id"], hits["score"], strict=True)) == expected
    assert max(sort_sizes) < len(texts) / 2
