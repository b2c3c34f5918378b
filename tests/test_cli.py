"""The command-line runner."""

from searchcredit.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "keyword_attribution" in listed and "sessions" in listed
    assert listed == job_names()


def test_runs_a_job(spark, sf0001, tmp_path):
    out = str(tmp_path / "headline")
    assert main(["headline_totals", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_attribute_with_a_config_file(spark, sf001, tmp_path):
    import json
    import os
    from collections import Counter

    from searchcredit import jobs

    settings = {
        "brand_terms": ["tallowbrook", "tallow brook"],
        "brand_tokens": ["tallow", "brook"],
        "brand_negative_terms": ["beef tallow"],
        "end_date": "2026-11-25",
        "days": 28,
    }
    path = tmp_path / "site.json"
    path.write_text(json.dumps(settings))
    out = str(tmp_path / "out")
    code = main([
        "attribute", out, "--config", str(path),
        "--search", os.path.join(sf001, "search_impressions.parquet"),
        "--events", os.path.join(sf001, "web_events.parquet"),
    ])
    assert code == 0
    got = spark.read.parquet(out)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, jobs._result(spark, sf001).collect()))


def test_config_from_mapping_applies_preset():
    from searchcredit.config import AttributionConfig

    cfg = AttributionConfig.from_mapping({"brand_terms": ["acme"], "preset": "ecommerce", "end_date": "2026-01-31"})
    assert cfg.weights["transactional"] == 2.5 and "coupon" in cfg.transactional_words
    assert cfg.window.end.isoformat() == "2026-01-31"
