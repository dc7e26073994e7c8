"""Tests for decoding responses, listings and files. The malformed inputs are synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from marketbars.functions.symbols import first_occurrences
from marketbars.functions.timeframes import FIVE_MINUTES
from marketbars.schemas import BAR_DDL
from marketbars.sources.archive import (
    extract_archived_bars,
    decode_packet_files,
    read_archive,
)
from marketbars.sources.fetch import next_bar_page
from marketbars.sources.files import read_folder, read_named_files
from marketbars.sources.listings import decode_pages
from marketbars.sources.replies import decode_responses, explode_bars
from marketbars.sources.setup_files import (
    decode_progress_files,
    decode_symbol_files,
    explode_progress_entries,
)
from tests.support import make_arrow_table, make_df, values

WELL_FORMED = [
    "{}",
    ' {"status": null, "results": null}\n',
    '{"status": 5, "status": "OK"}',
    '{"Status": 5, "other": {"a": 1, "a": [true]}}',
    '{"results": [{}, {"t": -1, "o": 1, "v": "1e2", "n": 0.5, "T": "x"}]}',
    '{"results": [null], "results": [{"v": "x", "v": 1}]}',
    '{"status": "OK", "results": 5, "results": [{"t": 1}]}',
    '{"status": {"a": 1, "a": 2}, "status": null, "resultsCount": [], "resultsCount": 1}',
]
MALFORMED = [
    *(
        "",
        " ",
        "null",
        "5",
        "[]",
        "[{}]",
        "{",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
    ),
    *(
        '{"status": 5}',
        '{"ticker": ["A"]}',
        '{"next_url": true}',
        '{"resultsCount": 1.5}',
        '{"resultsCount": "1"}',
    ),
    *(
        '{"results": {}}',
        '{"results": ""}',
        '{"results": [null]}',
        '{"results": [[]]}',
        '{"status": "a\tb"}',
    ),
    '{"status":"OK","results":[{"t":1}]}],"end":null}} junk',
    *(
        '{"results": [], "results": 5}',
        '{"results": 5, "results": "[]"}',
        '{"results": 5, "results": []} x',
        '"{}"',
    ),
    *('{"results": 5, "results": ["{}"]}', '{"results": 5, "results": [{"t": 1.0}]}'),
    '{"results": [{"t": 1, "t": ""}]}',
    *('{}], "more": [{}', '{}]}, "more": {"a": [{}', '{}], "end": [{}'),
    *(
        json.dumps({"results": [{"v": v}]})
        for v in ("", " 5", "5d", "05", "5\n", "NaN", True, 1e30, {})
    ),
    *(
        f'{{"results": [{bar}]}}'
        for bar in (
            '{"t": 1.5}',
            '{"t": "1"}',
            '{"o": "1"}',
            '{"o": "NaN"}',
            '{"h": true}',
        )
    ),
    json.dumps({"results": [{"t": 2**63}]}),
]


def replies(spark, bodies):
    return decode_responses(
        make_df(
            spark,
            "bar_responses",
            [{"response_id": i, "body": body} for i, body in enumerate(bodies)],
        )
    )


def decode_page_symbols(spark, kind, body):
    page = make_df(
        spark,
        "listing_pages",
        [{"page_id": 1, "kind": kind, "subject": "any", "body": body}],
    )
    return decode_pages(page).select("symbols", "failure").first()


def test_well_formed_requires_entire_body_to_be_valid(spark):
    bodies = WELL_FORMED + MALFORMED
    assert [
        bodies[i]
        for i in values(replies(spark, bodies).filter("well_formed"), "response_id")
    ] == WELL_FORMED


def test_duplicate_json_keys_use_last_value(spark):
    body = r'{"results": 5, "ticker": "_\"\u00e9[]", "results": [{"t": "x", "t": 1, "c": {}, "c": 0.1, "v": "2.5"}]}'
    decoded = replies(spark, [body])
    assert values(
        explode_bars(decoded, ["stated_ticker"]), "stated_ticker", "t", "c", "v"
    ) == [('_"é[]', 1, 0.1, 2)]
    contents = [
        '{"A": {"x": 1, "x": 2}, "B": null, "A": "2024-01-10"}',
        '{"A": "2024-01-10", "A": 5}',
    ]
    rows = [(i, "progress", "p", content) for i, content in enumerate(contents)]
    files = decode_progress_files(make_df(spark, "setup_files", rows))
    assert values(files, "file_id", "state") == [(0, "ok"), (1, "corrupt")]
    assert values(
        explode_progress_entries(files, FIVE_MINUTES), "ticker", "day_text"
    ) == [("A", "2024-01-10"), ("B", None)]


def test_next_bar_page_raises_only_for_malformed_bodies():
    for body in WELL_FORMED:
        assert next_bar_page(body) is None
    for body in MALFORMED:
        with pytest.raises(ValueError):
            next_bar_page(body)


def test_volumes_are_parsed_as_double_and_truncated(spark):
    expected_by_literal = {
        "1.5e6": 1_500_000,
        '"12.9"': 12,
        "-3.9": -3,
        "0.42": 0,
        "null": 0,
        str(2**53 + 1): 2**53,
    }
    body = (
        '{"results": ['
        + ",".join(f'{{"v": {v}, "n": {v}}}' for v in expected_by_literal)
        + "]}"
    )
    bars = explode_bars(replies(spark, [body]), [])
    assert values(bars, "position", "v", "n") == [
        (i, v, v or None) for i, v in enumerate(expected_by_literal.values())
    ]


def test_missing_bar_fields_use_defaults(spark):
    bars = explode_bars(replies(spark, ['{"results": [{"vw": 0}]}']), [])
    assert values(bars) == [(0, 0, 0.0, 0.0, 0.0, 0.0, 0, None, None)]


def test_responses_are_assigned_route_and_reason(spark):
    cases = [
        (200, '{"status": "OK"}', "accepted", None),
        (200, '{"status": "DELAYED"}', "skipped", None),
        (200, '{"status": "ok"}', "error", "API status not OK: ok"),
        (200, "{}", "error", "API status not OK: "),
        (200, None, "error", "parse JSON"),
        (429, '{"status": "OK"}', "error", "API rate limit (429)"),
        (503, "<html>", "error", "API status 503"),
        (None, None, "error", "API call failed"),
    ]
    rows = [
        {"response_id": i, "http_status": case[0], "body": case[1]}
        for i, case in enumerate(cases)
    ]
    decoded = decode_responses(make_df(spark, "bar_responses", rows))
    assert values(decoded, "response_id", "route", "reason") == [
        (i, *case[2:]) for i, case in enumerate(cases)
    ]


@pytest.mark.parametrize(
    "body, expected",
    [
        (
            ' symbol ,Name\naapl,Apple\nSHORT\nLONG,a,b\nbrk.b,"B, Inc"\n',
            ["AAPL", "BRK.B"],
        ),
        (
            '\r\nName,"Symbol"\r\n"two\r\nlines ""x""",a\r\n\r\n5" disk,b\r\nc,a\r\nd, \r\n',
            ["A", "A"],
        ),
        ('Symbol\n"a""b"\n"never closed\nc\n', ['A"B']),
        ("Symbol,Name\n", []),
        ("Name\nApple\n", None),
    ],
)
def test_decodes_csv_listings(spark, body, expected):
    assert tuple(decode_page_symbols(spark, "csv", body)) == (
        expected,
        "no symbol column" if expected is None else None,
    )


def test_large_csv_listing_is_not_truncated(spark):
    body = (
        'Symbol,Note\nfirst,"'
        + 'a""\n' * 100_000
        + '"\n'
        + "".join(f"s{i},x\n" for i in range(50_000))
    )
    symbols = decode_page_symbols(spark, "csv", body).symbols
    assert (len(symbols), symbols[0], symbols[-1]) == (50_001, "FIRST", "S49999")


@pytest.mark.parametrize(
    "kind, text, expected",
    [
        (
            "wiki_table",
            "| AAPL || a\n| BRK.B || b\n|MSFT || c\r| IBM || d\n| A2 || e",
            ["AAPL", "A2"],
        ),
        (
            "wiki_template",
            "{{NYSE link|BRK.B}} {{NASDAQ link|AMGN}} {{NYSE link|A1}}",
            ["BRK.B", "AMGN"],
        ),
        ("wiki_template", "{{nyse link|A}}", None),
    ],
)
def test_decodes_wiki_listings(spark, kind, text, expected):
    assert (
        decode_page_symbols(
            spark, kind, json.dumps({"parse": {"wikitext": {"*": text}}})
        ).symbols
        == expected
    )


def test_decodes_symbol_files(spark):
    cases = [
        (
            "a.TXT",
            "# note\r\naapl\r\n\r\n  # x\nibm # y\nAapl",
            ["AAPL", "IBM # Y"],
            None,
        ),
        ("a.json", '["# a", null, " b"]', ["# A", "B"], None),
        ("a.json", '["a", 5]', None, "malformed JSON"),
        ("a.txt", None, None, "missing file"),
        ("a.txt.bak", "a", None, "unsupported ending"),
    ]
    files = decode_symbol_files(
        make_df(
            spark,
            "setup_files",
            [(i, "symbols", *case[:2]) for i, case in enumerate(cases)],
        )
    )
    actual = values(files, "file_id", first_occurrences("symbols"), "reason")
    assert actual == [(i, *case[2:]) for i, case in enumerate(cases)]


def test_distinguishes_corrupt_from_missing_progress_files(spark, tmp_path):
    (tmp_path / ".good.json").write_text(
        '{"m:crypto:X:AB": "junk", "X:AB": null, "X:AB": "2024-01-10"}'
    )
    (tmp_path / ".cut.json").write_text('{"A": "2024-01')
    paths = [
        str(tmp_path / name) for name in (".good.json", ".cut.json", ".absent.json")
    ]
    files = decode_progress_files(read_named_files(spark, paths))
    assert values(files, "file_id", "state") == [
        (0, "ok"),
        (1, "corrupt"),
        (2, "missing"),
    ]
    assert values(
        explode_progress_entries(files, FIVE_MINUTES),
        "source",
        "asset_class",
        "ticker",
        "last_day",
    ) == [
        (None, None, "X:AB", date(2024, 1, 10)),
        ("m", "crypto", "X:AB", None),
    ]


def test_reads_archive_with_colons_in_paths(spark, tmp_path):
    folder = tmp_path / "crypto" / "X:AB"
    folder.mkdir(parents=True)
    (folder / "X:AB_2024-01-02.csv").write_text(
        "t,o,h,l,c,v,vw,n\n5,1,2,0.5,1.5,7,0,0\n\n5,1,2,0.5,1.75,7,0,3\n"
    )
    (folder / "X:AB_1d_2024-01-02.json").write_text('[{"t": 9, "c": 2}]')
    (folder / "X:AB_1d_2024-01-03.csv").write_text(
        f"t,o,h,l,c,v,vw,n\n5,1,2,0.5,1.5,{2**63},0,0\n"
    )
    (folder / "X:AB_1d_2024-01-04.csv.tmp").write_text("t")
    files = decode_packet_files(read_folder(spark, str(tmp_path)))
    assert values(files, "reason") == [None, None, "malformed csv", "not a packet path"]
    assert values(
        extract_archived_bars(files), "ticker", "timeframe", "t", "o", "c", "vw", "n"
    ) == [
        ("X:AB", "1d", 9, 0.0, 2.0, None, None),
        ("X:AB", "1min", 5, 1.0, 1.75, None, 3),
    ]


def test_reads_parquet_packets_from_archive(spark, tmp_path):
    folder = tmp_path / "crypto" / "X:A B"
    folder.mkdir(parents=True)
    for name in ("X:A B_5min_2024-01-02.parquet", "stray.parquet"):
        pq.write_table(
            make_arrow_table(BAR_DDL, [{"t": 5, "c": 1.0}, {"t": 5, "c": 2.0, "n": 0}]),
            folder / name,
        )
    (folder / "X:A B_1d_2024-01-02.json").write_text('[{"t": 9, "c": 3}]')
    bars, rejected = read_archive(spark, str(tmp_path))
    assert values(bars, "asset_class", "ticker", "timeframe", "c", "n") == [
        ("crypto", "X:A B", "1d", 3.0, None),
        ("crypto", "X:A B", "5min", 2.0, None),
    ]
    assert values(rejected, "substring_index(path, '/', -1)", "reason") == [
        ("stray.parquet", "not a packet path")
    ]
