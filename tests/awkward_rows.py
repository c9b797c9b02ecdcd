"""Edge-case rows for every rule. All rows, including the corrupted payloads, are synthetic test data."""

from __future__ import annotations

from math import inf, nan

from tests.support import (
    timestamp_at,
    make_csv_text,
    make_film_row,
    make_message_row,
    make_payload,
    make_reading_row,
    make_visit_row,
)

LATE_SEQ = 10**12

FILMS = [
    (None,) * 11,
    ("",) * 11,
    ("  ",) * 11,
    ("\t", " ", "　", "\t1994\n", "\t7.5 ", " +1000 ", "-3.9", "\t", "　", " ", "\t"),
    make_film_row(
        "x1",
        year="1980",
        rating_count="2147483647",
        collect_count=".5",
        genres="a//a/",
        countries="a//a/",
    ),
    make_film_row(
        "x1",
        year="1980",
        rating_count="2147483647",
        collect_count=".5",
        genres="a//a/",
        countries="a//a/",
    ),
    make_film_row(
        "x1",
        year="1981.9",
        rating_count="2147483648",
        collect_count="1e3",
        genres="a/*",
        countries="*",
    ),
    make_film_row(
        "x1 ",
        year="2025",
        rating_score="NaN",
        rating_count="1000",
        genres="a/b",
        countries="a",
        directors="/ /",
    ),
    make_film_row(
        "0x1",
        year="2026",
        rating_score="-inf",
        rating_count="999",
        genres="c",
        countries="a",
        directors=" Ann / Bo",
    ),
    make_film_row(
        "x2",
        year="1979",
        rating_score="7,5",
        rating_count="1,200",
        collect_count="NaN",
        genres="N/A",
    ),
    make_film_row(
        "x3",
        year="1985.",
        rating_score="1e1",
        rating_count="0",
        collect_count="NAN",
        genres=" ",
        directors="Bo/Bo",
    ),
    make_film_row(
        "NA",
        year="1986",
        rating_count="1000",
        genres="a/ a/A",
        countries="a",
        directors="Cy/Bo",
    ),
    make_film_row(
        None,
        rating_count="1000",
        genres="a/😀/～",
        countries="a/😀/～",
        directors="😀/～",
    ),
    make_film_row(
        "x4",
        title=" ",
        original_title="Only original",
        genres="a",
        summary='He said "why?", \\"no\\"\r\nend\r',
    ),
    make_film_row(
        "x5",
        title="#not a comment",
        summary="Kelvin İstanbul velé ＶＯＬ２ 山间story故事 㐀龥 a[b]c\\d_e WHY? why?",
    ),
    make_film_row(
        "x6",
        title='"',
        original_title=",",
        summary="\n",
        genres="/",
        countries="/",
        directors=" ",
    ),
]

_DELIVERABLE_FILMS = [record for record in FILMS if "\r" not in (record[-1] or "")]

FILM_FILES = [
    (
        -5,
        timestamp_at(0),
        make_csv_text(
            [make_film_row("x1", title="From the oldest delivery"), make_film_row("y1")]
        ),
    ),
    (LATE_SEQ, timestamp_at(0), make_csv_text([])),
    (LATE_SEQ + 1, timestamp_at(0), make_csv_text([]).rstrip()),
    (LATE_SEQ + 2, timestamp_at(0), make_csv_text(_DELIVERABLE_FILMS)),
    (
        LATE_SEQ + 3,
        timestamp_at(-99),
        make_csv_text(_DELIVERABLE_FILMS, "\r\n").removesuffix("\r\n"),
    ),
    (
        LATE_SEQ + 4,
        timestamp_at(0),
        make_csv_text(
            [
                make_film_row("y1", year="2000"),
                (),
                (),
                make_film_row("y1"),
                ("y2", "Too short"),
            ]
        ).rstrip(),
    ),
    (
        LATE_SEQ + 5,
        timestamp_at(0),
        make_csv_text(
            [
                (*make_film_row("y3"), "surplus"),
                (*make_film_row("y4"), ""),
                (),
                ("y5",),
                make_film_row("x3"),
            ],
            "\r\n",
        ),
    ),
    (
        LATE_SEQ + 6,
        timestamp_at(0),
        make_csv_text(
            [
                ("#y6", "Starts like a comment"),
                ("  ",),
                ("",),
                make_film_row("y7", summary="a\n\nb"),
            ]
        ),
    ),
]

_PAYLOADS = [
    b"",
    b" ",
    b"null",
    b"7",
    b"{}",
    b'[{"sensor_id": "a"}]',
    b"{'sensor_id': 'a'}",
    b'{"sensor_id": "a"',
    b'{"sensor_id": null}',
    b'{"sensor_id": ""}',
    b'{"sensor_id": " a"}',
    b'{"sensor_id": -7}',
    b'{"Sensor_ID": "a"}',
    b'{"sensor_id": "first", "sensor_id": "last"}',
    b'{"data": {"sensor_id": "nested"}}',
    b' \n{"sensor_id" : "\\u6e29\\"\\\\"}\n',
    b"a\xffb\xef\xbf\xbd\xe6\xb8",
    make_payload("a", 1, 0).replace(b'"a"', b'"\xffa\xc0"'),
    make_payload("a", "2", 0),
    make_payload("a", 2.0, 0),
    make_payload("a", 2**63, 0),
    make_payload("a", 2**63 - 1, 0),
    make_payload(7, 2, 0),
    make_payload("a", 2, 0, edge_node=None),
    make_payload("a", 3, 0, temperature="25", humidity=True, voltage=[3.7]),
    make_payload("a", 4, 0, temperature=nan, humidity=inf, voltage=-inf),
    make_payload("a", 5, 0, temperature=20, humidity=80, voltage=3.1),
    make_payload("a", 6, 0, temperature=35.01),
    make_payload("a", 7, 0, temperature=1.999e1),
    make_payload("a", 8, 0, timestamp="2025-03-01T00:00:00"),
    make_payload("a", 8, 0, timestamp="2025-02-30T00:00:00Z"),
    make_payload("a", 8, 0, timestamp="2025-03-01 00:00:00Z"),
    make_payload("a", 8, 0, timestamp="2025-03-01T00:00:00.1234567Z"),
    make_payload("a", 8, 0, timestamp="2025-03-01T05:45:00+05:45"),
    make_payload("a", 8, 0, timestamp="2025-02-28T01:00:00.000-23:00"),
    make_payload("a", 9, 0, timestamp="1969-12-31T23:59:59.5Z"),
    make_payload("a", 10, 0, timestamp="2036-02-07T06:28:16Z"),
]
_TOPICS = [
    "edge/sensor",
    "edge/sensor/",
    "edge/sensors/a",
    "Edge/Sensor/a",
    "edge/sensor//a",
]
_TOPICS += ["$SYS/x", "", "/", "edge/+/#", "a#"]

MESSAGES = [
    *[
        make_message_row(LATE_SEQ + index, 0, payload)
        for index, payload in enumerate(_PAYLOADS)
    ],
    *[
        make_message_row(LATE_SEQ + 100 + index, -1, make_payload("a", 1, 0), topic)
        for index, topic in enumerate(_TOPICS)
    ],
    make_message_row(-3, 600, make_payload("b", 1, 0)),
    make_message_row(-2, 1200.000001, make_payload("b", 2, 600)),
    make_message_row(-1, 4800.000001, make_payload("b", 3, 1200.000001)),
    make_message_row(
        0, 8400.000002, make_payload("b", 1, 4800.000001, temperature=40.0)
    ),
]

READINGS = [
    make_reading_row("a", 1, 0),
    make_reading_row("a", 1, 0),
    make_reading_row("a", 1, 0, temperature=30.0, node="n2"),
    make_reading_row("a", 8, 0, temperature=nan, humidity=None, voltage=inf),
    make_reading_row("b", 1, 0, temperature=None, humidity=-inf),
    make_reading_row("b", 2, 600, temperature=19.0, humidity=80.0),
    make_reading_row("b", 3, 1200.000001, temperature=nan, humidity=80.5),
    make_reading_row("b", 3, 1300, temperature=18.0, voltage=3.0),
    make_reading_row("b", 9, 1400, temperature=36.0, voltage=3.1),
    make_reading_row("b", 1, 4800.000001, temperature=40.0),
    make_reading_row("", 1, -1_740_787_200.5),
    make_reading_row("", 2, -1_740_787_199.5),
    *[make_reading_row("flat", seq, (seq - 1) * 9600) for seq in range(1, 11)],
]

VISITS = [
    make_visit_row(-1, -1, ""),
    make_visit_row(LATE_SEQ, -900, "x"),
    make_visit_row(LATE_SEQ + 1, 900, "x"),
    make_visit_row(LATE_SEQ + 2, 900, "x"),
    make_visit_row(LATE_SEQ + 3, 2700.000001, "x"),
    make_visit_row(LATE_SEQ + 4, 0, "X"),
    make_visit_row(LATE_SEQ + 5, 0, " x"),
    make_visit_row(LATE_SEQ + 6, -600_000, None, "x"),
    make_visit_row(LATE_SEQ + 7, 60, "  "),
    *[
        make_visit_row(LATE_SEQ + 100 + index, 3 * index - 60, "busy")
        for index in range(100)
        if index != 50
    ],
]

_FILTERS = [
    "#",
    "+",
    "+/+",
    "/",
    "/#",
    "+/#",
    "edge/+/+",
    "edge/+/#",
    "$SYS/+",
    "edge/sensor//+",
]
_FILTERS += ["#/", "##", "a#", "+a"]

TABLES = {
    "films": FILMS,
    "film_files": FILM_FILES,
    "sensor_messages": MESSAGES,
    "sensor_readings": READINGS,
    "site_visits": VISITS,
    "topic_filters": [
        (LATE_SEQ + index, None, topic_filter)
        for index, topic_filter in enumerate(_FILTERS)
    ],
    "documents": [
        (LATE_SEQ, None),
        (LATE_SEQ + 1, ""),
        (LATE_SEQ + 2, "Why?  velé\nK a]b\\c"),
    ],
}
