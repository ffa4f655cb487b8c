"""End-to-end tests driven by the config file and CLI. All documents are synthetic."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
import yaml
from askframe.cli import main
from askframe.queries import catalogue, ingestion
from askframe.sources.inputs import create_questions_df
from tests import pdf_files
from tests.helpers import collect_sorted_rows, write_files

EXAMPLE = Path(__file__).parent.parent / "examples" / "library.yaml"
FILES = {
    "legal/terms.pdf": pdf_files.from_pages(
        ["The termination notice period is 45 days.", "Sea law governs disputes."]
    ),
    "people/leave.pdf": pdf_files.from_pages(
        ["Staff get 30 days of leave."], compressed=True
    ),
    "people/broken.pdf": b"<html>",
}


@pytest.fixture
def configure(tmp_path):
    def write_config(**overrides):
        paths = {
            "source_folder": write_files(tmp_path / "source", FILES),
            "location": str(tmp_path / "tables"),
        }
        (tmp_path / "library.yaml").write_text(
            yaml.safe_dump(yaml.safe_load(EXAMPLE.read_text()) | paths | overrides)
        )
        return str(tmp_path / "library.yaml")

    return write_config


def test_cli_produces_answers_and_records_from_source_folder(
    spark, configure, tmp_path, capsys
):
    config_path = configure(database="default", table_names={"answers": "cli_answers"})
    create_questions_df(spark, ["How much leave do staff get?"]).write.parquet(
        str(tmp_path / "questions")
    )
    main([config_path, "run", str(tmp_path / "questions")])
    assert collect_sorted_rows(spark.table("cli_answers"), "top_path", "status") == [
        ("people/leave.pdf", "SUCCESS")
    ]
    main([config_path, "extract"])
    assert collect_sorted_rows(
        spark.table("records"), "path", "notice_days", "governing_law"
    ) == [
        ("legal/terms.pdf", 45, "Sea law governs disputes"),
        ("people/leave.pdf", None, None),
    ]
    capsys.readouterr()
    main([config_path, "ask", "Which law applies?"])
    assert capsys.readouterr().out.startswith("Sea law governs disputes [")
    main([config_path, "search", "leave"])
    assert "people/leave.pdf" in capsys.readouterr().out

    write_files(
        tmp_path / "source",
        {"people/new.pdf": pdf_files.from_pages(["How much leave do staff get? 31."])},
    )
    for command in (["ingest"], ["index"], ["refresh", str(tmp_path / "questions")]):
        main([config_path, *command])
    assert capsys.readouterr().out.endswith("answered 1 questions again\n")
    assert collect_sorted_rows(spark.table("cli_answers"), "top_path", "status") == [
        ("people/new.pdf", "SUCCESS")
    ]

    question_only_df = create_questions_df(spark, ["Which law?"] * 2).select("question")
    question_only_df.write.saveAsTable("bare_questions", path=str(tmp_path / "bare"))
    main([config_path, "answer", "default.bare_questions"])
    assert (
        collect_sorted_rows(spark.table("cli_answers"), "question", "top_path")
        == [("Which law?", "legal/terms.pdf")] * 2
    )


def test_publish_command_writes_parquet_and_registers_tables(
    spark, configure, tmp_path
):
    spark.sql(f"CREATE DATABASE published LOCATION '{tmp_path / 'database'}'")
    with pytest.raises(ValueError, match="own tables"):
        main(
            [
                configure(database="published"),
                "publish",
                str(tmp_path / "out"),
                "published",
            ]
        )
    main([configure(), "publish", str(tmp_path / "out"), "published"])
    chunks = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "chunks")), "path"
    )
    assert (
        chunks
        == collect_sorted_rows(spark.table("published.chunks"), "path")
        == [("legal/terms.pdf",), ("people/leave.pdf",)]
    )


def test_builtin_jobs_can_be_listed_and_run(spark, tiny_dir, tmp_path, capsys):
    catalogue.main([])
    assert "  skipped_files: Show which files" in capsys.readouterr().out
    catalogue.main(["skipped_files", tiny_dir, "--output", str(tmp_path / "result")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result"))
    ) == collect_sorted_rows(ingestion.skipped_files(spark, tiny_dir))
    with pytest.raises(SystemExit):
        catalogue.main(["no_such_job", tiny_dir])


def test_readme_lists_all_builtin_jobs():
    readme = (EXAMPLE.parent.parent / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for module in catalogue.JOB_MODULES
        for name in catalogue.discover_jobs(module)
        if f"`{name}`" not in readme
    ] == []


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"hitz": 3}, "hitz"),
        ({"location": None}, "location"),
        ({"splitter": {"size": 5, "overlap": 5}}, "overlap"),
        ({"splitter": {"vocabulary": "absent.json"}}, "absent.json"),
        ({"formats": {"pdf": "other"}}, "PDF reader"),
        ({"recall": 1.5}, "recall"),
        ({"template": "{question}"}, "context"),
        ({"field_kinds": {"notice_days": "money"}}, "money"),
    ],
)
def test_invalid_config_fails_fast(configure, capsys, changes, complaint):
    with pytest.raises(SystemExit):
        main([configure(**changes), "ingest"])
    assert complaint in capsys.readouterr().err
