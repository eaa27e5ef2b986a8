from shelfmark import cli
from shelfmark.llm.__main__ import REPORTS, build_parser
from tests.llm.corpora import documents, sorted_rows


def test_every_report_requires_only_source_argument():
    parser = build_parser()
    for report in REPORTS:
        assert (
            parser.parse_args(
                [report.__name__.replace("_", "-"), "--source", "corpus"]
            ).job
            is report
        )


def test_command_writes_report(spark, tmp_path):
    documents(spark, [(1, "a\nb\nc"), (2, "a\nb\nc\nd")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    command = [
        "deduplicated-lines",
        "--source",
        str(tmp_path),
        "--output",
        f"{tmp_path}/report",
    ]
    cli.run(spark, **vars(build_parser().parse_args(command)))
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/report").select("doc_id", "text")
    ) == [(1, "a\nb\nc"), (2, "d")]
