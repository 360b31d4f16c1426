"""A small site dataset in which nearly every row is an edge case.

All data is synthetic, and the malformed lines are intentional.
"""

from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from linklex.sources.site import SCHEMAS

MONDAY = datetime(2024, 3, 4, tzinfo=timezone.utc)
SMALLEST, LARGEST = -(2**63), 2**63 - 1

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def timestamp_at(**offset):
    return MONDAY + timedelta(**offset)


def make_edit(edit_id, src, dst, kind, edited_at, **delay):
    return (
        edit_id,
        src,
        dst,
        kind,
        edited_at,
        (edited_at or MONDAY) + timedelta(**delay),
    )


TABLES = {
    "page_titles": [
        (1, "The_Red_Fox", timestamp_at(days=-100)),
        (2, "red_fox_(film)", timestamp_at(days=-100, seconds=-1)),
        (3, "Red,_White_and_Blue", timestamp_at(days=-93)),
        (4, "Blue_Fox", None),
        (5, "", timestamp_at(days=-1)),
        (6, "Blue_Fox", timestamp_at(days=-2)),
        (7, None, timestamp_at(days=-3)),
        (8, "(_,_)", timestamp_at(days=-90)),
        (9, "\t_Zebra\t_\x01", timestamp_at(days=-4)),
        (10, "a\tb_ÉCOLE II_🌿_ｚ^x]y-z\\w", timestamp_at(days=-20000)),
        (11, "fox_fox_fox", timestamp_at(days=-5)),
        (12, "one_two_three_four", timestamp_at(days=-80)),
        (13, "Zebra", timestamp_at(days=-6)),
        (14, "🌿🌿", timestamp_at(days=-6)),
        (LARGEST, " zebra ", timestamp_at(days=-7)),
    ],
    "prose_lines": [
        (1, 1, "The cat and the Cat."),
        (1, 1, "The cat and the Cat."),
        (1, 2, "A cat's hat; NOT a cat! blue fox, BLUE FOX"),
        (2, 3, 'e-mail@home "quoted" \x0cpadded\x0c padded \x0cThe'),
        (2, 1, "blue \x0c fox one two three"),
        (3, 1, "one two three four; fox fox fox fox"),
        (3, 2, "red fox " * 6 + "red the fox"),
        (4, 1, "blue fox"),
        (4, 2, "Blue Fox"),
        (4, 3, "   "),
        (5, 1, None),
        (5, 2, "of the"),
        (13, 1, "zebra 🌿 ｚ École école ii"),
        (None, 1, "blue fox zebra cat"),
    ],
    "stop_words": [
        ("the",),
        ("the",),
        ("The",),
        ("and",),
        ("Fox",),
        (" red",),
        (None,),
    ],
    "delimiter_lines": [(" _,()",), ("",), (None,), ("^]-\\_",)],
    "link_lines": [
        ("a.txt", "1: 2 3 3 10"),
        ("a.txt", "1: 2 3 3 10"),
        ("a.txt", "2: 3 9 10 1"),
        ("a.txt", "3: 2"),
        ("a.txt", "4: 2  3 99"),
        ("a.txt", "5: 5"),
        ("a.txt", "6: 1:2:3"),
        ("a.txt", "11:"),
        ("a.txt", " 012 :\t+9\t -3 \t"),
        ("a.txt", "13: 99 13000000000"),
        ("b.txt", "20: 21"),
        ("b.txt", "21: 20 21"),
        ("b.txt", "22: 20"),
        ("b.txt", f"{SMALLEST}: {LARGEST} 0"),
        ("b.txt", f"1: {LARGEST + 1}"),
        ("b.txt", "7"),
        ("b.txt", "x: 1"),
        ("b.txt", ": 1"),
        ("b.txt", "1: 1.5"),
        ("b.txt", "1: 2\t3"),
        ("b.txt", "1: 2 \t 3"),
        ("b.txt", "1: 4\x7f"),
        ("b.txt", "1: ٤"),
        ("b.txt", " \t"),
        ("b.txt", None),
    ],
    "named_link_lines": [
        ("a.txt", "The_Red_Fox: Blue_Fox red_fox_(film) RED_FOX_(FILM) 10 9"),
        ("a.txt", " the_red_fox\t: 007 7 \t a\tb"),
        ("a.txt", ": zebra 🌿 ｚ"),
        ("a.txt", "Two Words: one: two"),
        ("a.txt", "lonely:"),
        ("a.txt", "no colon"),
        ("a.txt", None),
    ],
    "league_lines": [
        ("featured", "1 2  004"),
        ("featured", "4 98 x 1.0 \t 11\t 9"),
        ("featured", None),
        ("rivals", "2 3 20"),
        ("rivals", ""),
        ("retired", "500"),
    ],
    "named_league_lines": [
        ("THE_RED_FOX ",),
        ("the_red_fox",),
        ("",),
        ("two words",),
        (None,),
    ],
    "saved_count_lines": [
        ("007", "word", 'a"b\t1'),
        ("007", "word", "\t2"),
        ("007", "word", " x \t 3 "),
        ("007", "word", "p\tq\t4"),
        ("007", "word", "red\t5000000000"),
        ("007", "word", "red\t5000000000"),
        ("007", "word", "🌿\t-1"),
        ("007", "word", "17"),
        ("007", "word", "half\t0.5"),
        ("007", "word", None),
        ("007", "page", "9\t1"),
        ("007", "page", " 010\t1"),
        ("007", "page", "nine\t1"),
        ("a/b=c é*%", "word", "fox\t0"),
        ("", "page", "7\t2"),
        ("", "page", "+7\t2"),
        ("", "other", "7\t2"),
    ],
    "link_edits": [
        make_edit(1, 1, 2, "remove", timestamp_at(minutes=1)),
        make_edit(1, 1, 2, "remove", timestamp_at(minutes=1)),
        make_edit(2, 1, 2, "add", timestamp_at(minutes=31)),
        make_edit(3, 1, 2, "add", timestamp_at(minutes=61, seconds=1)),
        make_edit(4, 1, 2, "remove", timestamp_at(minutes=91), hours=24),
        make_edit(6, 4, 6, "add", timestamp_at(days=6, hours=23, minutes=59)),
        make_edit(5, 4, 6, "remove", timestamp_at(days=6, hours=23, minutes=59)),
        make_edit(7, 4, 7, "add", timestamp_at(days=7), hours=24, seconds=1),
        make_edit(8, 4, 7, "remove", timestamp_at(days=7), seconds=-5),
        make_edit(9, 5, 5, "remove", timestamp_at(days=8)),
        make_edit(10, 3, 6, "add", timestamp_at(days=8)),
        make_edit(11, 3, 6, "remove", timestamp_at(days=8, hours=1, seconds=1)),
        make_edit(12, 3, 2, "add", timestamp_at(days=22)),
        make_edit(13, 3, 9, "add", timestamp_at(days=-20000, minutes=10)),
        make_edit(14, None, 2, "add", timestamp_at(days=1)),
        make_edit(15, 1, None, "add", timestamp_at(days=1)),
        make_edit(16, 1, 3, None, timestamp_at(days=1)),
        make_edit(17, 1, 3, "Remove", timestamp_at(days=1)),
        make_edit(18, 1, 3, "remove", None),
    ],
    "page_topics": [
        (1, "nature"),
        (2, "film"),
        (3, None),
        (4, "nature"),
        (6, "art"),
        (77, "art"),
    ],
    "documents": [
        (1, "The cat\nsat on\r\nthe CAT", "web"),
        (2, "The cat\nsat on\r\nthe CAT", "web"),
        (3, "dog \x0c dog", None),
        (4, "dog bird", "unknown"),
        (5, "of the", "wordless"),
        (6, None, "textless"),
    ],
}


def write_table(path, schema, rows):
    fields = [field.split() for field in schema.split(", ")]
    columns = {
        name: pa.array([row[index] for row in rows], _ARROW_TYPES[sql_type])
        for index, (name, sql_type) in enumerate(fields)
    }
    pq.write_table(pa.table(columns), path)


def write(folder, tables):
    """Write every site table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)
