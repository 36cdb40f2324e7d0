"""End-to-end CLI tests, from CSV ingestion to alert export."""

import gzip
from pathlib import Path

import pandas as pd
import pytest

from spindlecast import cli


def export_csv(
    source_dir: str, table: str, output_dir: Path, by: str | None = None
) -> None:
    df = pd.read_parquet(
        Path(source_dir, f"{table}.parquet"), dtype_backend="pyarrow"
    ).drop(columns="row_id", errors="ignore")
    for name, partition_df in df.groupby(by) if by else [(table, df)]:
        partition_df.drop(columns=by or []).to_csv(
            output_dir / f"{str(name).removesuffix('.csv')}.csv", index=False
        )


def test_import_train_and_alert(spark, tiny_folder, tmp_path):
    export_csv(tiny_folder, "smart_logs", tmp_path, by="source_file")
    export_csv(tiny_folder, "smart_daily", tmp_path, by="file_day")
    export_csv(tiny_folder, "fault_tags", tmp_path)
    export_csv(tiny_folder, "fault_tags_extra", tmp_path)
    for command in (
        f"import-logs --template {tmp_path}/smart_%Y%m.csv --period 2018-05..2018-07",
        f"import-daily --template {tmp_path}/%Y-%m-%d.csv --period 2018-08-31..2018-09-02",
        f"import-faults --csv {tmp_path}/fault_tags.csv",
        f"import-faults --csv {tmp_path}/fault_tags_extra.csv --extra",
        f"train-forest --out {tmp_path}/forest --training 2018-05..2018-06 --validation 2018-07 --trees 3",
        f"daily-alerts --model {tmp_path}/forest/model --out {tmp_path}/alerts --period 2018-09 --k 3",
    ):
        cli.main([*command.split(), "--data", str(tmp_path / "fleet")])
    (alerts_path,) = (tmp_path / "alerts").glob("*.csv.gz")
    alert_dates = [
        line.split(",")[-1]
        for line in gzip.decompress(alerts_path.read_bytes()).decode().splitlines()
    ]
    assert alert_dates == ["2018-09-01"] * 3 + ["2018-09-02"] * 3


def test_alerts_from_csv_match_alerts_from_imported_table(spark, tiny_folder, tmp_path):
    export_csv(tiny_folder, "smart_daily", tmp_path, by="file_day")
    for file in sorted(tmp_path.glob("*.csv")):
        file.rename(tmp_path / f"smart_{file.name.replace('-', '')}")
    exports = []
    csv_command = f"alerts-from-csv --csv {tmp_path}/*.csv --report {tmp_path}/refused"
    for command in (f"daily-alerts --data {tiny_folder}", csv_command):
        cli.main(
            f"{command} --model {tiny_folder} --out {tmp_path}/alerts --period 2018-09 --k 3".split()
        )
        (alerts_path,) = (tmp_path / "alerts").glob("*.csv.gz")
        exports.append(gzip.decompress(alerts_path.read_bytes()).splitlines())
    assert exports[0] == exports[1] and len(exports[0]) == 90


def test_import_logs_quarantines_malformed_lines(spark, tmp_path):
    # Synthetic file with one deliberately truncated line.
    (tmp_path / "log_201806_east.csv").write_text(
        "serial_number,model,dt\na,1,20180601\nb,1\n"
    )
    command = f"import-logs --template {tmp_path}/log_%Y%m_*.csv --period 2018-05..2018-06 --quarantine {tmp_path}/bad"
    cli.main([*command.split(), "--data", str(tmp_path / "fleet")])
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("fleet/smart_logs.parquet", "bad")
    ] == [1, 1]


def test_runs_query_by_name(spark, tiny_folder, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "class_balance",
            "--data",
            tiny_folder,
            "--out",
            str(tmp_path),
        ]
    )
    assert "cohort" in spark.read.parquet(str(tmp_path)).columns
    with pytest.raises(SystemExit, match="choose from"):
        cli.main(
            [
                "query",
                "--name",
                "balance",
                "--data",
                tiny_folder,
                "--out",
                str(tmp_path),
            ]
        )


def test_help_shows_defaults(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily-alerts", "--help"])
    assert "2018-09-01..2018-09-30" in capsys.readouterr().out
