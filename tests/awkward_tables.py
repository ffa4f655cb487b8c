"""A small synthetic dataset covering edge cases and data skew: in most tables, a third of the rows share one key.

All texts, questions and model replies are synthetic test data, and the malformed values are intentional.
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow.parquet as pq

from askframe.sources.inputs import SCHEMAS
from tests import pdf_files
from tests.helpers import create_arrow_table, timestamp_at, md5

WORDS = "the head of treasury payroll budget review payment due training hours".split()
WORDS += "Éclair straße ﬁle x² ½ данные 文書 𝒜".split()
BOILERPLATE_NOTICE = (
    "All rights reserved. Which law governs disputes is the law of the sea."
)
EDGE_CASE_TEXTS = [
    "* * *",
    "",
    "  Payment falls DUE!\r\n　when services are done\u0085",
    "{context} {question} %s $1 \\1 \\ <|endoftext|> 🙂 é\x1f",
    "This document will take effect on 2023-02-30 or 2024-01-01.",
    "This document will take effect on 12024-02-299.",
    "The annual spending limit is 1234567890123456789 credits.",
    "The annual spending limit is ٣ or 007 credits. Records are retained for ten years.",
    "The termination notice period is 30 days [see annex]",
]
PATHS = [
    "people/a.pdf",
    "people/b c+%20.pdf",
    "People/x.pdf",
    "stray.pdf",
    "/rooted.pdf",
    "légal/～.pdf",
    "légal/🙂.pdf",
]
FIELDS = [
    ("effective_date", "On which date will this document take effect?"),
    ("notice_days", "How many days is the termination notice period?"),
    ("retention_years", "For how many years are records retained?"),
    ("spending_limit", "What is the annual spending limit?"),
    ("governing_law", "Which law governs disputes?"),
    ("wordless", "???"),
]


def _generate_text(rng: random.Random, num_words: int) -> str:
    separators = [" "] * 12 + [". ", "? ", "\n", "\n\n", "\n\n\n", "  ", "\r\n"]
    return "".join(
        rng.choice(WORDS) + rng.choice(separators) for _ in range(num_words)
    ).strip()


def _generate_long_texts(rng: random.Random) -> list[str]:
    repeated = "the same line again\n" * 120
    return [
        _generate_text(rng, 900),
        "x" * 1024,
        "a " + "文" * 1500 + " b",
        repeated,
        " \n  ",
        "​",
        *EDGE_CASE_TEXTS[:4],
    ]


def _generate_file_tables(rng: random.Random) -> dict[str, list[tuple]]:
    valid_pdf = pdf_files.from_pages(
        ["Budget (draft)\nreview’s due", "", "payroll hours " * 700], compressed=True
    )
    contents = {
        "people/a.pdf": valid_pdf,
        "people/copy & a+%20.pdf": valid_pdf,
        "people/cut.pdf": valid_pdf[:-9],
        "people/page.pdf": b"<html>made up</html>",
        "people/blank.pdf": pdf_files.from_pages([""]),
        "people/empty.pdf": b"",
        "people/null.pdf": None,
        "people/UPPER.PDF": valid_pdf,
        "people/_drafts/x.pdf": valid_pdf,
        ".hidden.txt": b"hidden",
        "notes/bad.txt": b"fine \xed\xa0\x80",
        "notes/overlong.txt": b"\xc0\xaf",
        "notes/marked.txt": "﻿one\r\n\f\ftwo\f".encode(),
        "notes/null.txt": None,
    } | {
        f"notes/{n}.txt": text.replace("? ", "\f").encode()
        for n, text in enumerate(_generate_long_texts(rng))
    }
    events = []
    for event_id in range(45):
        path = (
            "notes/0.txt"
            if event_id % 3 == 0
            else rng.choice([*contents, "new/a.txt", "new/b.pdf"])
        )
        event_type = rng.choice(["put", "put", "put", "delete", "touch"])
        content = rng.choice(
            [contents.get(path), valid_pdf, _generate_text(rng, 300).encode(), None]
        )
        events.append(
            (
                event_id,
                path,
                event_type,
                timestamp_at(rng.randrange(4)),
                timestamp_at(rng.randrange(9000)),
                content,
            )
        )
    return {
        "raw_files": [
            (path, timestamp_at(-(10**6)), 7, content)
            for path, content in contents.items()
        ],
        "file_events": events + events[:5],
    }


def _generate_document_tables(rng: random.Random) -> dict[str, list[tuple]]:
    texts = _generate_long_texts(rng)
    page_counts = ["1", "007", "", "1234567890", "3\n", " 2", "٣", "-1", None, "2.0"]
    parse_results = [
        ({"num_pages": count, "parsed_content": text}, "SUCCESS")
        for count, text in zip(page_counts, texts)
    ]
    parse_results += [
        None,
        (None, "SUCCESS"),
        ({}, "SUCCESS"),
        ({"parsed_content": None}, "SUCCESS"),
        parse_results[0],
    ]
    failure_statuses = [
        None,
        "success",
        "ERROR: ",
        "ERROR: ERROR: two\nERROR: lines ",
        "odd",
    ]
    parse_results += [
        ({"parsed_content": "text"}, status) for status in failure_statuses
    ]
    return {
        "staged_docs": [
            (f"{PATHS[n % len(PATHS)]}{n}", timestamp_at(n), n, result)
            for n, result in enumerate(parse_results)
        ],
        "documents": list(enumerate([*texts, texts[0], None])),
        "benchmark": list(enumerate([_generate_text(rng, 9), "the same line", "?"])),
    }


def _generate_chunk_tables(rng: random.Random) -> dict[str, list[tuple]]:
    texts = (
        EDGE_CASE_TEXTS
        + [_generate_text(rng, rng.randrange(3, 40)) for _ in range(70)]
        + [_generate_text(rng, 700), BOILERPLATE_NOTICE.upper()]
    )
    chunk_keys = [("big/one.pdf", n) for n in range(60)] + [
        (path, n) for path in PATHS for n in range(16) if n != 5
    ]
    chunks = [
        (*key, BOILERPLATE_NOTICE if n % 3 == 0 else texts[n % len(texts)])
        for n, key in enumerate(chunk_keys)
    ]
    chunks += [
        (f"single/{n}.pdf", 0, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, *[BOILERPLATE_NOTICE] * 6])
    ]
    chunk_rows = [(*chunk, md5(chunk[2])) for chunk in chunks]
    chunk_rows += [
        ("clash/a.pdf", 0, "zebra budget", "one-id"),
        ("clash/b.pdf", 0, "apple payroll", "one-id"),
    ]

    feed = {}
    for i in range(150):
        key = (
            chunk_keys[0]
            if i % 3 == 0
            else rng.choice([*chunk_keys, ("new/n.pdf", 0), ("single/2.pdf", 0)])
        )
        change_type = rng.choice(
            [
                "insert",
                "delete",
                "delete",
                "update_preimage",
                "update_postimage",
                "other",
            ]
        )
        text = rng.choice(
            [
                *texts[:30],
                BOILERPLATE_NOTICE,
                *(f"new payroll text {n}" for n in range(9)),
            ]
        )
        version = rng.randint(1, 12)
        feed[key, change_type, version] = (
            *key,
            text,
            md5(text),
            change_type,
            version,
            timestamp_at(version),
            timestamp_at(rng.randrange(9000)),
        )
    edge_case_changes = [
        (
            "single/0.pdf",
            0,
            EDGE_CASE_TEXTS[0],
            md5(EDGE_CASE_TEXTS[0]),
            "delete",
            3,
            timestamp_at(3),
            timestamp_at(3),
        ),
        (
            "single/4.pdf",
            0,
            EDGE_CASE_TEXTS[4],
            md5(EDGE_CASE_TEXTS[4]),
            "delete",
            4,
            timestamp_at(4),
            timestamp_at(8000),
        ),
        (
            "single/4.pdf",
            1,
            EDGE_CASE_TEXTS[4],
            md5(EDGE_CASE_TEXTS[4]),
            "insert",
            4,
            timestamp_at(4),
            timestamp_at(4),
        ),
        (
            "stray.pdf",
            1,
            "ignored",
            md5("ignored"),
            "update_preimage",
            99,
            timestamp_at(99),
            timestamp_at(99),
        ),
    ]
    return {
        "doc_chunks": chunk_rows + chunk_rows[:9],
        "chunk_feed": [*feed.values(), *edge_case_changes, *edge_case_changes],
    }


def _generate_vectors(
    rng: random.Random, count: int, base_vector: list[float]
) -> list[tuple]:
    """Generate (model ID, vector) pairs: a third duplicate `base_vector`, some are scaled copies, some are invalid."""
    invalid_vectors = [
        None,
        [],
        base_vector[:48],
        [0.0] * 64,
        *([value, *base_vector[1:]] for value in (None, float("nan"), float("-inf"))),
    ]
    edge_cases = [
        ("enc-1", base_vector),
        (None, base_vector),
        *(("enc-2", vector) for vector in invalid_vectors),
    ]
    edge_cases += [
        ("enc-2", [value * scale for value in base_vector])
        for scale in (4.0, 1e-30, 1e3, -1.0)
    ]
    noisy_vectors = [
        [value + rng.gauss(0, rng.choice([0.1, 0.5, 2.0])) for value in base_vector]
        for _ in range(count)
    ]
    vectors = edge_cases + [
        ("enc-2", base_vector if n % 5 < 2 else vector)
        for n, vector in enumerate(noisy_vectors)
    ]
    return rng.sample(vectors[:count], count)


def _responses(rng: random.Random, chunk_ids: list[str]) -> list[str | None]:
    def build_response(
        content: object, finish_reason: object = "stop", usage: object = None
    ) -> str:
        usage = usage or {"prompt_tokens": rng.randrange(900), "completion_tokens": 3}
        return json.dumps(
            {
                "choices": [
                    {"message": {"content": content}, "finish_reason": finish_reason}
                ],
                "usage": usage,
            }
        )

    a, b, c = chunk_ids
    cited_answer = f"{_generate_text(rng, 6)} [{a}][{b}] [{a}]\n\n"
    cited_answer += (
        f"[[{c}]] law [ {a} ] [] [{b.upper()}] [unknown] [{c}\n[{a}]\n* [x\ny]"
    )
    malformed = [
        build_response(cited_answer)[:-2],
        build_response(cited_answer) + " trailing",
        build_response(cited_answer) + "]",
        "<html>",
        "",
        "[]",
        "null",
        None,
    ]
    wrong_type_usage = {"prompt_tokens": "7", "completion_tokens": 1.5}
    wrong_types = [
        build_response(None),
        build_response(12),
        build_response({"a": 1}),
        build_response("", "length", wrong_type_usage),
    ]
    well_formed = [
        build_response(cited_answer),
        build_response(cited_answer, "length"),
    ] * 9
    return [
        *well_formed,
        build_response('no "citation" \\ é'),
        '{"choices": []}',
        *malformed,
        *wrong_types,
    ]


def _generate_question_tables(
    rng: random.Random, chunk_ids: list[str]
) -> dict[str, list[tuple]]:
    edge_cases = [
        None,
        "",
        "  ",
        "?!",
        *EDGE_CASE_TEXTS[2:4],
        "WHICH  law, governs disputes",
        "disputes governs law which",
        "zzz",
    ]
    texts = (
        edge_cases
        + ["Which law governs disputes?"] * 20
        + [_generate_text(rng, rng.choice([2, 8, 260])) for _ in range(31)]
    )
    folders = [None, None, "people", "big", "", "/", "légal", "nowhere"]
    questions = [
        (
            n - 3,
            text,
            rng.choice(folders),
            timestamp_at(n % 3 and n * 7),
            timestamp_at(n),
        )
        for n, text in enumerate(texts)
    ]

    replies = []
    for reply_id in range(120):
        unknown_question = (999, None, None, timestamp_at(0), None)
        question_id, _, _, asked_at, _ = (
            questions[12]
            if reply_id % 3 == 0
            else rng.choice([*questions, unknown_question])
        )
        cited_ids = [md5(BOILERPLATE_NOTICE), *rng.sample(chunk_ids, 2)]
        context_ids = rng.choice(
            [
                cited_ids,
                cited_ids,
                cited_ids[::-1],
                [None, cited_ids[1], "unknown", cited_ids[1], cited_ids[0]],
                [],
                None,
            ]
        )
        requested_at = asked_at + (
            timestamp_at(rng.choice([-1, 0, 5, 10, 10.001, 70])) - timestamp_at(0)
        )
        status = rng.choice([200] * 6 + [429, 503, None])
        latency = rng.choice([None, 5, 2**31 - 1])
        responses = _responses(rng, cited_ids)
        call = (
            question_id,
            rng.choice("ab"),
            requested_at,
            timestamp_at(rng.randrange(-9, 300)),
            latency,
            status,
            context_ids,
        )
        replies.append((reply_id, *call, responses[reply_id % len(responses)]))

    labelled_ids = [
        md5(BOILERPLATE_NOTICE),
        md5(BOILERPLATE_NOTICE.upper()),
        "unknown",
        *chunk_ids[:12],
    ]
    labels = [
        (
            rng.randrange(-4, 30),
            rng.choice(labelled_ids),
            rng.choice([0, 0, 1, None, 2]),
            timestamp_at(n),
        )
        for n in range(300)
    ]
    return {
        "questions": questions,
        "model_replies": replies + replies[:10],
        "relevance_labels": labels,
    }


def rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    tables = (
        _generate_file_tables(rng)
        | _generate_document_tables(rng)
        | _generate_chunk_tables(rng)
        | {"extraction_fields": FIELDS}
    )
    chunk_ids = sorted({row[3] for row in tables["doc_chunks"]})
    tables |= _generate_question_tables(rng, chunk_ids)
    base_vector = [rng.gauss(0, 1) for _ in range(64)]
    indexed_ids = [*chunk_ids[3:], "orphan"]
    chunk_vectors = zip(
        indexed_ids, _generate_vectors(rng, len(indexed_ids), base_vector)
    )
    tables["chunk_vectors"] = [
        (chunk_id, rng.choice(PATHS), *vector, timestamp_at(0))
        for chunk_id, vector in chunk_vectors
    ]
    tables["question_vectors"] = [
        (question_id, *vector)
        for question_id, vector in enumerate(_generate_vectors(rng, 60, base_vector))
    ]
    return tables


def write(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all input tables to `data_dir` as Parquet. Any table missing from `tables` is written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, []), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
