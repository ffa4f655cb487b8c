"""Check that streams match batch results on edge-case data sent in three out-of-order batches with a restart."""

import pyarrow.parquet as pq
import pytest

from askframe.operators.chunking import CHUNK_KEY, Splitter
from askframe.operators.embedding import Index
from askframe.operators.parsing import ALL_EXTRACTORS
from askframe.plans.upkeep import TrackedCorpus
from askframe.queries import indexing_sql, streams, streams_sql
from askframe.sources.inputs import read_input, read_parquet_stream
from askframe.sources.tables import Table
from askframe.streaming.answers import answer_arriving_questions
from askframe.streaming.library import IndexFeedConsumer, ingest_file_events
from askframe.streaming.monitoring import (
    ModelHealthMonitor,
    OverdueQuestionMonitor,
    build_service_events,
)
from tests.comparison import assert_same_table, connect
from tests.doubles import CallLog, RecordingEmbedder
from tests.helpers import (
    timestamp_at,
    make_chunk_change_row,
    create_chunks_df,
    create_df,
    collect_sorted_rows,
    stopping_before_commit,
)


@pytest.fixture
def play(spark, awkward_dir, tmp_path):
    """Replay tables in three overlapping batches. The second fails before committing to `failing_table`, then reruns."""

    def replay(run_stream, failing_table, *table_names):
        for batch_id in range(3):
            for offset, name in enumerate(table_names):
                source = pq.read_table(f"{awkward_dir}/{name}.parquet")
                (tmp_path / name).mkdir(exist_ok=True)
                row_indices = [
                    i
                    for i in range(len(source))
                    if (i // 2 + offset) % 3 == batch_id or i < 4
                ]
                pq.write_table(
                    source.take(row_indices), tmp_path / name / f"{batch_id}.parquet"
                )
            args = [
                *(
                    read_parquet_stream(spark, f"{tmp_path}/{name}", name)
                    for name in table_names
                ),
                f"{tmp_path}/progress",
            ]
            if batch_id == 1:
                with stopping_before_commit(failing_table):
                    run_stream(*args)
            run_stream(*args)

    return replay


def assert_equals_sql(result_df, data_dir, statement):
    with connect(data_dir) as conn:
        expected = conn.sql(statement).to_arrow_table()
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)


def create_index_follower(spark, base_dir, **options):
    index = Table(spark, f"{base_dir}/index", ["chunk_id"])
    chunk_positions = Table(spark, f"{base_dir}/places", CHUNK_KEY)
    return IndexFeedConsumer(index, chunk_positions, **options)


def test_index_refresh(spark, awkward_dir, tmp_path, play):
    consumer = create_index_follower(spark, tmp_path)
    consumer.start_from(read_input(spark, awkward_dir, "doc_chunks"))
    play(consumer.refresh, consumer.places, "chunk_feed")
    statement = f"SELECT * EXCLUDE (origin) FROM ({indexing_sql.SYNC_INDEX_SQL})"
    assert_equals_sql(consumer.index.read(), awkward_dir, statement)


def test_index_refresh_embeds_only_new_chunks(spark, tmp_path):
    log = CallLog(tmp_path)
    consumer = create_index_follower(spark, tmp_path, embedder=RecordingEmbedder(log))
    consumer.start_from(
        create_chunks_df(spark, {"a": ["shared", "doomed"], "b": ["shared"]})
    )
    log.news()
    changes = [
        make_chunk_change_row("a", 0, "fresh", "update_postimage", 5),
        make_chunk_change_row("a", 1, "doomed", "delete", 5),
    ]
    with stopping_before_commit(consumer.places):
        consumer.apply(create_df(spark, changes, "chunk_feed"))
    consumer.apply(create_df(spark, changes, "chunk_feed"))
    consumer.apply(
        create_df(
            spark,
            [make_chunk_change_row("a", 1, "too late", "insert", 4)],
            "chunk_feed",
        )
    )
    assert log.news() == ["fresh"]
    assert collect_sorted_rows(consumer.index.read(), "chunked_text", "path") == [
        ("fresh", "a"),
        ("shared", "b"),
    ]


def test_file_ingestion(spark, awkward_dir, tmp_path, play):
    corpus = TrackedCorpus(
        Table(spark, f"{tmp_path}/chunks", ["path"]), Splitter(), ALL_EXTRACTORS
    )
    play(
        lambda events, checkpoint_dir: ingest_file_events(
            events, corpus, checkpoint_dir
        ),
        corpus.table,
        "file_events",
    )
    expected_df = streams.stream_ingest_files(spark, awkward_dir)
    assert (
        collect_sorted_rows(corpus.chunks(), *expected_df.columns)
        == collect_sorted_rows(expected_df)
        != []
    )
    assert {
        status[:7] for (status,) in collect_sorted_rows(corpus.failures(), "status")
    } == {"ERROR: "}


def test_question_answering(spark, awkward_dir, workspace, tmp_path, play):
    log = CallLog(tmp_path)
    answers = workspace.table("answers")
    index = Index(
        Index.over(read_input(spark, awkward_dir, "doc_chunks")).entries,
        RecordingEmbedder(log),
    )

    def run_stream(questions, checkpoint_dir):
        initial_count = answers.read().count() if answers.exists() else 0
        _ = log.news()
        answer_arriving_questions(questions, index, answers, checkpoint_dir)
        assert len(log.news()) == answers.read().count() - initial_count

    play(run_stream, answers, "questions")
    assert_equals_sql(
        answers.read(), awkward_dir, streams_sql.STREAM_ANSWER_QUESTIONS_SQL
    )


def test_model_health(spark, awkward_dir, tmp_path, play):
    monitor = ModelHealthMonitor(spark, str(tmp_path))
    play(monitor.watch, monitor.health, "model_replies")
    assert_equals_sql(
        monitor.health.read(), awkward_dir, streams_sql.STREAM_MODEL_HEALTH_SQL
    )


def test_overdue_questions(spark, awkward_dir, tmp_path, play):
    monitor = OverdueQuestionMonitor(spark, str(tmp_path), ids_per_part=16)
    play(monitor.watch, monitor.overdue, "questions", "model_replies")
    assert_equals_sql(
        monitor.overdue.read(), awkward_dir, streams_sql.STREAM_OVERDUE_QUESTIONS_SQL
    )


def test_late_batch_reads_only_affected_partitions(spark, tmp_path):
    def apply_batch(questions, calls):
        questions_df = create_df(
            spark,
            [
                (question_id, "?", None, timestamp_at(minute), timestamp_at(0))
                for question_id, minute in questions
            ],
            "questions",
        )
        replies_df = create_df(
            spark,
            [
                (*ids, "m", timestamp_at(minute), timestamp_at(0), 5, 429, [], "")
                for *ids, minute in calls
            ],
            "model_replies",
        )
        health_monitor.apply(replies_df)
        overdue_monitor.apply(build_service_events(questions_df, replies_df))

    health_monitor = ModelHealthMonitor(spark, f"{tmp_path}/h")
    overdue_monitor = OverdueQuestionMonitor(spark, f"{tmp_path}/o", ids_per_part=100)
    apply_batch([(900, 50_000)], [(1, 900, 50_000)])
    # Corrupt the unrelated partitions so that any attempt to read them fails.
    unrelated_files = {file: file.read_bytes() for file in tmp_path.rglob("part-*")}
    for file in unrelated_files:
        file.write_bytes(b"unreadable")
    apply_batch([(1, 0)], [(2, 1, 1)])
    apply_batch([], [(3, 1, 2), (2, 1, 1)])
    for file, content in unrelated_files.items():
        file.write_bytes(content)
    assert collect_sorted_rows(health_monitor.health.read(), "calls", "throttled") == [
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted_rows(
        overdue_monitor.overdue.read(), "question_id", "failed_calls"
    ) == [(1, 2), (900, 1)]
