"""Command-line interface: `python -m askframe CONFIG COMMAND`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from askframe.operators.answering import answer_question
from askframe.operators.search import search
from askframe.plans.library import Library
from askframe.session import create_cli_session
from askframe.settings import Settings
from askframe.sources.inputs import read_questions


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="askframe", description="Answer questions from a library of documents."
    )
    parser.add_argument("config", help="a YAML file like examples/library.yaml")
    subparsers = parser.add_subparsers(dest="command", required=True)
    ingest = subparsers.add_parser(
        "ingest",
        help="load, parse and chunk the new and changed files of the source folder",
    )
    ingest.add_argument("--rebuild", action="store_true", help="redo all files")
    publish = subparsers.add_parser(
        "publish", help="ingest all files into plain folders and names for other tools"
    )
    publish.add_argument(
        "location", help="a new base folder for the raw, parsed and chunk tables"
    )
    publish.add_argument(
        "database", help="the database, or catalog.database, for their names"
    )
    index = subparsers.add_parser(
        "index", help="build the index, or sync it with the chunk table"
    )
    index.add_argument(
        "--relearn-cells",
        action="store_true",
        help="learn the cells for approximate search anew",
    )
    refresh = subparsers.add_parser(
        "refresh",
        help="ingest, index, and answer again the questions whose hits changed",
    )
    subparsers.add_parser(
        "extract", help="ask the configured fields of every new or changed document"
    )
    subparsers.add_parser(
        "search", help="show the best chunks for one question"
    ).add_argument("question")
    subparsers.add_parser("ask", help="answer one question").add_argument("question")
    answer = subparsers.add_parser(
        "answer", help="answer a table of questions and save the answers"
    )
    answer.add_argument(
        "--resume",
        action="store_true",
        help="keep the successful answers that are already saved",
    )
    run = subparsers.add_parser("run", help="ingest, index and answer")
    for subparser in (answer, run, refresh):
        subparser.add_argument(
            "questions",
            help="a catalog table or Parquet path with question and perhaps question_id",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Configuration errors are reported before the Spark session starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings.from_yaml(args.config)
    except (OSError, ValueError, ImportError) as error:
        parser.error(str(error))
    _run_command(Library(create_cli_session(), settings), args)


def _run_command(library: Library, args: argparse.Namespace) -> None:
    settings = library.settings
    match args.command:
        case "ingest":
            print(library.ingest(args.rebuild))
        case "publish":
            print(library.publish(args.location, args.database))
        case "index":
            library.update_index()
            library.index(args.relearn_cells)
        case "refresh":
            refreshed_df = library.rerun(read_questions(library.spark, args.questions))
            print(f"answered {refreshed_df.count()} questions again")
        case "extract":
            library.extract().show(truncate=60)
        case "search":
            search(library.index(), args.question, settings.hits).show(truncate=100)
        case "ask":
            ask_kwargs = {
                "k": settings.hits,
                "template": settings.template,
                "max_tokens": settings.max_tokens,
            }
            row = answer_question(
                args.question,
                library.index(),
                settings.model,
                parallelism=1,
                **ask_kwargs,
            ).first()
            print(row.answer or row.status)
        case "answer" | "run":
            questions_df = read_questions(library.spark, args.questions)
            answers_df = (
                library.run(questions_df)
                if args.command == "run"
                else library.answer(questions_df, args.resume)
            )
            answers_df.select(*questions_df.columns, "answer", "status").show(
                truncate=80
            )
