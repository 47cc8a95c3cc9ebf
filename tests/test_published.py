"""What jobs publish can be read back and equals their result."""

from pyspark.sql import functions as F

from quarry.plans import cars, edits
from quarry.reporting import last_report


def texts(rows, *columns):
    return sorted(tuple(None if r[c] is None else bytes(r[c]).decode() for c in columns) for r in rows)


def test_window_sums_are_published_as_text(spark, small_dir, tmp_path):
    edits.run_edit_bytes_per_user(spark, small_dir, f"{tmp_path}/topic")
    want = sorted((r.user_name, f"({r.user_name},{r.byte_sum})") for r in edits.edit_bytes_per_user(spark, small_dir).collect())
    assert texts(spark.read.parquet(f"{tmp_path}/topic").collect(), "key", "value") == want


def test_pairs_are_written_as_lines(spark, small_dir, tmp_path):
    cars.run_grade_salary_join(spark, small_dir, f"{tmp_path}/pairs")
    want = sorted(f"({r.name},{r.grade},{r.salary})" for r in cars.grade_salary_join(spark, small_dir).collect())
    assert sorted(r.value for r in spark.read.text(f"{tmp_path}/pairs").collect()) == want


def test_late_edits_are_reported(spark, small_dir):
    counts = edits.run_late_edits_dropped(spark, small_dir)
    assert last_report("late_edits_dropped")["dropped"] == counts.agg(F.sum("n_late")).first()[0] > 0
