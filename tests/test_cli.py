import pytest

from clicktide import cli
from clicktide.operators.lateness import LatenessPolicy
from clicktide.plans import lateness, records, rules
from tests.support import assert_rows, query_rows


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    output_lines = capsys.readouterr().out.splitlines()
    assert len(output_lines) == 2 * len(cli.find_jobs())
    assert "filter_user_views(user)" in output_lines


def test_options_are_coerced_to_parameter_types():
    assert cli.parse_options(records.shard_by_key, ["shards=3", "rule=7"]) == {
        "shards": 3,
        "rule": "7",
    }
    assert cli.parse_options(rules.literal_rule_counts, ['rules=[["a", "b"]]']) == {
        "rules": [["a", "b"]]
    }
    options = cli.parse_options(lateness.late_side_output, ['policy={"delay_ms": 1}'])
    assert options == {
        "policy": LatenessPolicy(size_ms=10_000, delay_ms=1, allowed_ms=60_000)
    }


@pytest.mark.parametrize(
    "arguments",
    [
        ["nothing", "."],
        ["user_sessions", ".", "gap=1"],
        ["user_sessions", ".", "gap_ms=x"],
    ],
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])


def test_run_saves_result_as_parquet(spark, shop_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "run",
            "filter_user_views",
            shop_dir,
            "user=u-probe",
            "--save",
            str(tmp_path / "views"),
        ]
    )
    expected = query_rows(
        shop_dir,
        "SELECT seq, user_id, url, ts_ms FROM page_views WHERE user_id = 'u-probe'",
    )
    assert_rows(spark.read.parquet(str(tmp_path / "views")), expected)
