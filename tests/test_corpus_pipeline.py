import base64

import corpus_pipeline
from sponsorpulse.llm import bpe


def test_token_ids_are_written_before_they_are_decoded(spark, tmp_path, monkeypatch):
    """A task that encoded and decoded in one go would keep two Python workers."""
    ranks = "\n".join(f"{base64.b64encode(bytes([b])).decode()} {b}" for b in range(256))
    (tmp_path / bpe.VOCABULARY).write_text(ranks)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    docs = spark.createDataFrame([(1, "en", "a", "ab é"), (1, "en", "a", "ab é"), (2, None, None, None)], "doc_id long, lang string, source string, text string")
    tokens = corpus_pipeline.tokenize(spark, docs, "")
    assert tokens._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    found = sorted((r.doc_id, r.lang, r.tokens, r.n_tokens, r.text) for r in tokens.collect())
    ids = [*"ab é".encode()]
    assert found == [(1, "en", ids, 5, "ab é")] * 2 + [(2, None, [], 0, "")]
