from datetime import date

import pytest

from wardhouse.cli import build_parser, find_jobs, main


def test_parses_options_by_type():
    options = build_parser().parse_args(
        "upsert_dim_patient --source in --as-of 2025-01-31 --batch-borders 2024-06-01".split()
    )
    assert (options.source, options.warehouse_dir) == ("in", None)
    assert (options.as_of, options.batch_borders) == (
        date(2025, 1, 31),
        [date(2024, 6, 1)],
    )


def test_parameter_without_default_is_required():
    with pytest.raises(SystemExit):
        build_parser().parse_args("nightly_incremental_refresh --source in".split())


def test_every_job_has_a_docstring():
    assert all(job.__doc__ for job in find_jobs().values())


def test_prints_result_or_writes_parquet(spark, small_source, tmp_path, capsys):
    command = ["source_top_pairs", "--source", small_source, "--top", "1"]
    main(command)
    assert "A01" in capsys.readouterr().out
    main([*command, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [("A01", "P1", 2)]
