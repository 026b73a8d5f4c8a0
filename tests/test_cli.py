"""End-to-end CLI tests, from CSV ingestion to both dashboards. The input files are synthetic."""

from pathlib import Path

from tarn.cli import main
from tarn.plans.catalog import JOBS
from tests.storage import write_delivery

REGIONS_CSV = b"""Country/Region,Population,TotalCases,TotalDeaths,TotalRecovered,ActiveCases
World,,9000,90,900,8010
Oslin,100000,2000,20,1000.0,980
Brevia,0,1000,n/a,10,990
"""
VIDEOS_CSV = b"""video_id,title,channel_title,category_id,publish_time,views,likes,comment_count
a,First,Oslin TV,23,2021-01-31T23:30:00-02:00,100,8,2
b,Second,Oslin TV,34,junk,100,30,0
c,Third,,10,2021-01-01T00:00:00.000Z,0,1,1
"""


def test_ingest_upload_analyse_and_drop(spark, tmp_path, capsys):
    for folder in ("corona", "youtube"):
        (tmp_path / folder).mkdir()
    write_delivery(tmp_path / "corona", "worldometer_data.csv", REGIONS_CSV)
    write_delivery(tmp_path / "youtube", "USvideos.csv", VIDEOS_CSV)
    write_delivery(
        tmp_path,
        "days.csv",
        b"Date,New cases,New deaths,New recovered\n2021-02-02,5,1,\n2021-02-01,3,0,\n",
    )
    lake_dir = str(tmp_path / "lake")
    output_dir = str(tmp_path / "results")

    def read_result(name, *columns):
        return (
            spark.read.parquet(f"{output_dir}/{name}").select(*columns or "*").collect()
        )

    assert main(["ingest", lake_dir, str(tmp_path)]) == 0
    assert main(["upload", lake_dir, str(tmp_path / "days.csv"), "day_wise"]) == 0
    assert main(["epidemic", lake_dir, "--output", output_dir]) == 0
    assert read_result("global_totals") == [(12000, 110, 1910, 9980)]
    assert read_result("daily_trend") == [
        ("2021-02-01", 3, 0, None),
        ("2021-02-02", 5, 1, None),
    ]
    assert read_result("top_countries", "country_region", "cases_per_population") == [
        ("Oslin", 2),
        ("Brevia", None),
    ]
    assert read_result("outcome_rates") == [(1, "World", 10, 1), (2, "Oslin", 50, 1)]

    assert main(["videos", lake_dir, "US", "--output", output_dir]) == 0
    assert read_result("video_summary") == [("US", 3, 200, "Comedy", 20)]
    assert read_result("monthly_trend", "month") == [
        ("2021-01",),
        ("2021-02",),
        (None,),
    ]
    assert read_result("top_videos_by_views", "title") == [
        ("First",),
        ("Second",),
        ("Third",),
    ]

    assert main(["describe", lake_dir, "worldometer_data"]) == 0
    assert "TotalRecovered" in capsys.readouterr().out
    assert main(["describe", lake_dir, "--output", output_dir]) == 0
    assert ("worldometer_data", "TotalDeaths", 4, "bigint", 3, 1) in read_result(
        "columns"
    )
    assert set(read_result("preview", "table_name", "origin")) >= {
        ("day_wise", "upload"),
        ("youtube_usvideos", "feed"),
    }
    assert main(["compact", lake_dir]) == 0
    assert main(["drop", lake_dir, "day_wise"]) == 0
    assert main(["drop", lake_dir, "day_wise"]) == 1
    capsys.readouterr()
    assert main(["tables", lake_dir]) == 0
    assert "day_wise" not in capsys.readouterr().out


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in JOBS.items()
        if f"`{name}` | {job.__doc__.splitlines()[0]}" not in readme
    ] == []


def test_job_writes_tables_to_specified_lake(sample_dir, lake):
    assert main(["run", "region_version_history", sample_dir, "--lake", lake.path]) == 0
    assert lake.tables() == ["region_history"]


def test_jobs_run_on_dataset_built_from_landing_folder(spark, tmp_path):
    (tmp_path / "youtube").mkdir()
    write_delivery(
        tmp_path / "youtube",
        "USvideos.csv",
        VIDEOS_CSV + b"a,First again,Oslin TV,23,junk,300,8,2\n",
    )
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "results")
    assert main(["dataset", str(tmp_path), data_dir]) == 0
    assert main(["run", "video_summary", data_dir, "--output", output_dir]) == 0
    assert spark.read.parquet(f"{output_dir}/video_summary").first()[:4] == (
        "US",
        4,
        500,
        "Comedy",
    )
