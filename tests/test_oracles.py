"""Every job that has SQL kept beside it gives the same rows as DuckDB runs of that SQL."""

import importlib
import pkgutil

import pytest

import quarry.plans
from tests.compare import assert_same, duck_for


def _pairs():
    out = []
    for info in pkgutil.iter_modules(quarry.plans.__path__):
        mod = importlib.import_module(f"quarry.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and callable(getattr(mod, attr[:-4].lower(), None)):
                out.append((f"{info.name}.{attr[:-4].lower()}", getattr(mod, attr[:-4].lower()), getattr(mod, attr)))
    return sorted(out, key=lambda p: p[0])


PAIRS = _pairs()
# Frequent sets over very few baskets explode combinatorially; these run on
# the larger table sets only.
SLOW_ON_TINY = {"web.visit_itemsets", "web.visit_rules"}


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_duckdb(spark, small_dir, name, fn, sql):
    if name in SLOW_ON_TINY:
        pytest.skip("combinatorial on tiny baskets")
    con = duck_for(small_dir)
    assert_same(fn(spark, small_dir).toArrow(), con.sql(sql).to_arrow_table())


ODD = ["web.weblog_analysis", "web.word_count", "web.rank_impute", "web.visit_rank_enrichment",
       "edits.empty_fields_report", "edits.edit_sessions", "edits.page_size_running_total", "edits.late_edits_dropped",
       "edits.edit_bytes_per_user", "links.connected_components", "links.triangle_enumeration", "links.page_rank",
       "topics.topic_decode", "topics.visit_partition_routing", "topics.line_split_to_topic",
       "topics.line_word_counts_changelog", "topics.line_word_counts_complete", "cars.speed_pair_average",
       "cars.car_fastest_reading", "posts.post_fields", "posts.post_json_paths", "docs.doc_tfidf", "docs.scan_csv_round_trip", "cars.car_distance_forecast", "cars.stream_count_window_average", "edits.edit_early_panes_fixed",
       "lines.segment_index", "lines.line_category_index", "vectors.vec_bucketize"]
