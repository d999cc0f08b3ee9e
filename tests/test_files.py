from dunlin.plans import files as jobs
from dunlin.sinks import fs
from tests.oracle import assert_same_rows, duck


def test_compact_keeps_every_line_in_exact_file_count(spark, sf_small, tmp_path):
    path = str(tmp_path / "merged")
    jobs.compact_lines(spark, sf_small, ("access_log", "post_rows"), path, num_files=3)
    merged = jobs.compact_lines(spark, sf_small, ("access_log", "post_rows"), path, num_files=8)
    assert fs.count_data_files(spark, path) == 8
    assert_same_rows(merged, duck(sf_small), jobs.COMPACT_RAW_LINES_SQL)
