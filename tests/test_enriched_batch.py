"""The enriched batch carries each article's chunks."""

from feedloom.plans import batch


def test_chunks_in_order(spark, small_dir):
    rows = batch.run_enrich_latest_batch(spark, small_dir).select("cleaned_content", "n_chunks", "chunks").collect()
    assert rows
    for r in rows:
        assert len(r.chunks) == r.n_chunks > 0
        assert r.cleaned_content.startswith(r.chunks[0].strip()[:40]) and r.chunks[-1].strip()[-40:] in r.cleaned_content
