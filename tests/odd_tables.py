"""Small input tables consisting mostly of edge cases: ties, duplicates, boundary timestamps and invalid values.

All data is synthetic, including the corrupted payloads and the API key in the error messages.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq

from marketbars.queries.progress_sql import REFETCH_CHUNKS
from marketbars.schemas import BAR
from tests.support import DAY, MINUTE, make_arrow_table, epoch_millis, run_sql

NAN, INF = float("nan"), float("inf")
TICKERS = ["A", "a", "B.B", "X:AB", "Ö電", "", "..", "A/B c%"]
CURRENCY_PAIRS = [
    "C:EURUSD",
    "C:USDEUR",
    "C:USDJPY",
    "C:EURGBP",
    "C:GBPJPY",
    "C:CHFGBP",
    "C:NOKSEK",
    "C:USDUSD",
    "C:EURusd",
]
INSTRUMENTS = [
    *(("massive", "stocks", ticker) for ticker in TICKERS),
    *((source, "crypto", "X:AB") for source in ("massive", "altfeed", "Zed")),
]
TIMEFRAME_LABELS = [
    "5min",
    "5min",
    "1d",
    "1min",
    "7h",
    "2wk",
    "1mo",
    "0min",
    "30sec",
    "1D",
]
SYMBOLS = [
    "A",
    " a\t",
    "b.b",
    "\N{NO-BREAK SPACE}C\N{IDEOGRAPHIC SPACE}",
    "x:ab",
    "D",
    "",
    " ",
    "# no",
    None,
]
REASONS = [
    "no data",
    "no data",
    "No data",
    None,
    'Get "https://h.example/x?key=made-up": refused\nwhy?\t?x y',
]
DAYS = [
    "2025-11-01",
    "2025-11-04",
    "2025-11-05",
    "2025-11-06",
    "2025-08-01",
    "2030-01-01",
]
INVALID_DAYS = [
    None,
    "",
    "2025-02-30",
    "2025-1-05",
    " 2025-11-01",
    "2025-11-01\n",
    "2025-11-01T00:00:00Z",
]
START = datetime(2025, 10, 31, 23, tzinfo=UTC)


def write_edge_case_tables(data_dir: str, seed: int = 0) -> None:
    """Write all input tables to `data_dir` as Parquet."""
    rng = random.Random(seed)
    tracked_series = list(
        dict.fromkeys(
            (*rng.choice(INSTRUMENTS), rng.choice(TIMEFRAME_LABELS)) for _ in range(60)
        )
    )
    tables_with_duplicates = {
        "ticks": _generate_ticks(rng),
        "stored_bars": _generate_stored_bars(rng),
        "tracked_series": tracked_series,
        "job_results": _generate_job_results(rng, tracked_series),
        "bar_responses": _generate_bar_responses(rng, tracked_series),
        "listing_pages": _generate_listing_pages(rng),
    }
    tables_without_duplicates = {
        "splits": _generate_splits(rng),
        "progress_entries": _generate_progress_entries(rng, tracked_series),
        "asset_specs": _generate_asset_specs(rng),
        "ticker_lookups": _generate_ticker_lookups(rng),
        "setup_files": _generate_setup_files(rng),
        "packet_files": _generate_packet_files(rng),
    }
    for name, generated_rows in (
        tables_with_duplicates | tables_without_duplicates
    ).items():
        rows = list(generated_rows)
        if name in tables_with_duplicates:
            rows += rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), f"{data_dir}/{name}.parquet")
    responses = list(
        _generate_refetch_responses(
            rng, run_sql(f"FROM ({REFETCH_CHUNKS}) ORDER BY ALL", data_dir).to_pylist()
        )
    )
    pq.write_table(
        make_arrow_table("refetch_responses", responses + responses[::4]),
        f"{data_dir}/refetch_responses.parquet",
    )


def _maybe_edge_case(rng, default, *edge_cases, chance=0.1):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _maybe_corrupt(rng, text, chance=0.1):
    return _maybe_edge_case(
        rng, text, None, "", text[:-1], f"{text} x", f"[{text}]", "null", chance=chance
    )


def _generate_ticks(rng):
    for seq in range(-20, 1500):
        minutes = _maybe_edge_case(rng, rng.randrange(0, 150, 5), *range(0, 3000, 30))
        ts = START + timedelta(
            minutes=minutes, microseconds=rng.choice([0, 0, 1, -1, 1500])
        )
        delay = _maybe_edge_case(
            rng, 0, 600_000_000, 600_000_001, 10**10, -(10**10), chance=0.2
        )
        price = _maybe_edge_case(
            rng, rng.randrange(90, 110) / 8, None, NAN, INF, 0.0, -1.0, 60.0, 2.0
        )
        size = _maybe_edge_case(rng, rng.randrange(3), None, -1, 2**40)
        yield seq, *rng.choice(INSTRUMENTS), ts, price, size, ts + timedelta(
            microseconds=delay
        )


def _generate_stored_bars(rng):
    market_returns = [rng.gauss(0, 0.02) for _ in range(90)]

    def generate_versions(series, t, close):
        for _ in range(_maybe_edge_case(rng, 1, 0, 2, 3, chance=0.2)):
            prices = (close * 0.99, close * 1.02, close * 0.98, close, close)
            o, h, low, c, vw = (
                _maybe_edge_case(
                    rng, p, NAN, INF, -INF, 0.0, -p, p * 10, close, chance=0.02
                )
                for p in prices
            )
            v = _maybe_edge_case(rng, rng.randrange(100, 200), 0, -5, 900, 2**40)
            vw = _maybe_edge_case(rng, vw, None, 0.0)
            n = _maybe_edge_case(rng, 7, None, 0, -1)
            bar_time = _maybe_edge_case(rng, t, 0, -1, -DAY, t + 17, chance=0.03)
            yield *series, bar_time, o, h, low, c, v, vw, n, rng.randrange(
                3
            ), rng.randrange(10**9)

    for instrument in INSTRUMENTS + [
        ("massive", "forex", pair) for pair in CURRENCY_PAIRS
    ]:
        close, (beta, noise) = rng.choice([2e-5, 50.0, 3e9]), rng.choice(
            [(1, 0), (1, 0.004), (0, 0.02), (0, 0)]
        )
        for day in range(rng.choice([0, 0, 8, 55]), 90):
            close *= 1 + beta * market_returns[day] + rng.gauss(0, noise)
            yield from generate_versions(
                (*instrument, "1d"), epoch_millis("2025-08-08") + day * DAY, close
            )
    for instrument in INSTRUMENTS:
        for label in ["5min", rng.choice(TIMEFRAME_LABELS[3:])]:
            for slot in rng.sample(range(0, 1200, 6), 80):
                t = epoch_millis("2025-10-31") + slot * 5 * MINUTE
                yield from generate_versions(
                    (*instrument, label), t, rng.choice([10.0, 10.05, 11.0])
                )


def _generate_splits(rng):
    for split_id in range(40):
        ratio = _maybe_edge_case(
            rng, rng.choice([2.0, 0.1, 1.5]), None, NAN, INF, 0.0, -2.0, chance=0.3
        )
        yield split_id, *rng.choice(INSTRUMENTS), date.fromisoformat(
            rng.choice(DAYS)
        ), ratio


def _generate_progress_entries(rng, tracked_series):
    keys = {
        (rng.choice([":".join(s[:3]), s[2]]), s[3])
        for s in rng.choices(tracked_series, k=45)
    }
    return [
        (*key, _maybe_edge_case(rng, rng.choice(DAYS), *INVALID_DAYS, chance=0.2))
        for key in sorted(keys)
    ]


def _generate_job_results(rng, tracked_series):
    for result_id in rng.sample(range(500_000), 500):
        from_day = date(2025, 10, 25) + timedelta(days=rng.randrange(-40, 12))
        to_day = from_day + timedelta(days=rng.choice([-2, 0, 1, 3, 70]))
        finished_at = START + timedelta(
            minutes=15 * rng.randrange(-400, 20), microseconds=rng.choice([0, -1])
        )
        outcome = (
            rng.choice([None, from_day]),
            rng.random() < 0.4,
            rng.choice(REASONS),
            rng.randrange(9),
        )
        run_id = _maybe_edge_case(rng, rng.randrange(40), 0, chance=0.3)
        yield result_id, run_id, *rng.choice(
            tracked_series[:15]
        ), from_day, to_day, *outcome, rng.choice([None, 0, 1]), finished_at


def _generate_response_body(rng, ticker, from_day):
    def generate_bar():
        values = {
            "t": _maybe_edge_case(
                rng,
                epoch_millis(str(from_day)) + rng.randrange(3) * MINUTE,
                None,
                -1,
                0,
            ),
            **{
                name: _maybe_edge_case(rng, 10.5, None, 3, 0, 1e-7)
                for name in ("o", "h", "l", "c", "vw")
            },
            **{
                name: rng.choice([5, 1.5e6, "12.9", -3.9, 0.42, None, 2**53 + 1, "1E2"])
                for name in ("v", "n")
            },
        }
        invalid_fields = _maybe_edge_case(
            rng,
            {},
            {"v": " 5"},
            {"n": 1e30},
            {"v": True},
            {"t": 1.5},
            {"o": "1"},
            chance=0.02,
        )
        return _maybe_edge_case(
            rng,
            dict(rng.sample(list(values.items()), 7)) | invalid_fields,
            None,
            [],
            chance=0.01,
        )

    payload = {
        "status": _maybe_edge_case(
            rng, "OK", "DELAYED", "DELAYED", "DELAYED", "ok", None, 5, chance=0.15
        ),
        "ticker": _maybe_edge_case(rng, ticker, None, "OTHER"),
        "resultsCount": _maybe_edge_case(rng, 2, None, 0),
        "next_url": rng.choice([None, "", "https://h.example/more"]),
        "results": _maybe_edge_case(
            rng, [generate_bar() for _ in range(rng.randrange(4))], None
        ),
    }
    return _maybe_corrupt(rng, json.dumps(payload), chance=0.05)


def _generate_bar_responses(rng, tracked_series):
    ids = iter(rng.sample(range(10**6), 10**5))
    for today in (date(2025, 11, day) for day in range(7, 12)):
        yesterday = today - timedelta(days=1)
        chunks = [(date(2025, 11, day), yesterday) for day in range(2, today.day)]
        chunks.append((date(2023, 11, 7), date(2025, 11, 5)))
        for series in tracked_series:
            for chunk_idx, (from_day, to_day) in enumerate(chunks):
                job = (
                    today.day * 10 + chunk_idx // 2,
                    today,
                    *series,
                    chunk_idx % 2,
                    _maybe_edge_case(rng, 2, 1, 3),
                    from_day,
                    to_day,
                )
                for page_no in _maybe_edge_case(
                    rng, [0], [], [1], [0, 0], [0, 1], [0, 0, 0, 0, 1, 2], chance=0.3
                ):
                    status = _maybe_edge_case(rng, 200, None, 429, 403, 500)
                    received_at = START + timedelta(
                        seconds=12 * rng.randrange(50), microseconds=rng.choice([0, -1])
                    )
                    response = (
                        rng.randrange(2),
                        status,
                        _generate_response_body(rng, series[2], from_day),
                        REASONS[-1],
                        received_at,
                    )
                    yield next(ids), *job, page_no, *response


def _generate_refetch_responses(rng, chunks):
    ids = iter(rng.sample(range(10**6), 10**4))
    for chunk in chunks:
        for page_no in _maybe_edge_case(rng, [0], [], [1], [0, 0], [0, 1], chance=0.2):
            response = {
                "response_id": next(ids),
                "page_no": page_no,
                "http_status": _maybe_edge_case(rng, 200, 429, chance=0.02),
            }
            yield chunk | response | {
                "body": _generate_response_body(rng, chunk["ticker"], chunk["from_day"])
            }


def _generate_asset_specs(rng):
    groups = [
        "sp500",
        " SP500",
        "nasdaq100",
        "dji",
        "russell2000",
        "all",
        "All\t",
        "",
        None,
    ]
    for spec_id in range(150):
        yield (
            spec_id,
            rng.randrange(60),
            rng.choice([None, "", " Massive", "altfeed"]),
            rng.choice(
                [None, " ", "stocks", "Stocks", "crypto", " crypto", "FOREX", "bonds"]
            ),
            _maybe_edge_case(rng, True, False, None, chance=0.2),
            _maybe_edge_case(rng, rng.sample(groups, rng.randrange(3)), None, ["ftse"]),
            _maybe_edge_case(rng, rng.choices(SYMBOLS, k=rng.randrange(5)), None),
            rng.choice([True, False, None]),
        )


def _generate_listing_pages(rng):
    def generate_wiki_page(*fragments):
        return json.dumps(
            {
                "parse": {
                    "wikitext": {
                        "*": "".join(rng.choices(fragments, k=rng.randrange(5)))
                    }
                }
            }
        )

    def generate_csv():
        header = rng.choice(
            ["Symbol,Name", '" symbol ",SYMBOL', "Name,Symbol", "Name,Sector"]
        )
        lines = [
            "a,b",
            'c,"D, ""x""\ny"',
            "",
            "short",
            "x,y,z",
            'q"r,s',
            " ,\t",
            '"b.b",A',
        ]
        return rng.choice(["\n", "\r\n"]).join(
            ["", header, *rng.choices(lines, k=rng.randrange(6))]
        )

    def generate_vendor_page():
        entries = [
            {"ticker": s, "active": rng.choice([True, True, False, None])}
            for s in rng.sample(SYMBOLS, 3)
        ]
        results = _maybe_edge_case(
            rng, entries, None, [], [None], [{"ticker": 5}], [{"active": "yes"}]
        )
        return json.dumps(
            {
                "results": results,
                "next_url": rng.choice([None, "", "p", "q", "r", "lost"]),
            }
        )

    body_generators = {
        ("csv", "sp500"): generate_csv,
        ("csv", "dji"): generate_csv,
        ("wiki_table", "nasdaq100"): lambda: generate_wiki_page(
            "| A || a\n", "| B.B || b\n", "|C || c\r", "| D2 ||\n"
        ),
        ("wiki_template", "dji"): lambda: generate_wiki_page(
            "{{NYSE link|B.B}}", "{{NASDAQ link|A}}", "{{NYSE link|A1}}"
        ),
        **{
            ("catalog", market): generate_vendor_page
            for market in ("stocks", "crypto", "fx")
        },
        **{
            ("etf", fund): generate_vendor_page
            for fund in ("SPY", "QQQ", "DIA", "IWM", "GLD")
        },
    }
    ids = iter(rng.sample(range(10**6), 10**4))
    for config_id in range(58):
        for listing_key, generate_body in body_generators.items():
            for cursor in _maybe_edge_case(
                rng,
                [None],
                [],
                [None, "p", "q", "r"],
                [None, None, "p", "p", ""],
                chance=0.3,
            ):
                status = _maybe_edge_case(rng, 200, 403, 403, 500, None, chance=0.06)
                yield next(
                    ids
                ), config_id, *listing_key, cursor, status, _maybe_corrupt(
                    rng, generate_body(), chance=0.03
                )


def _generate_ticker_lookups(rng):
    for lookup_id in range(12):
        payload = {
            "status": _maybe_edge_case(rng, "OK", "ok", None, 1),
            "results": {"active": _maybe_edge_case(rng, True, False, None)},
        }
        ticker = rng.choice(["A", "a", "B.B", "C", "X:AB"])
        yield lookup_id, ticker, _maybe_edge_case(
            rng, 200, 404, 500, None, chance=0.2
        ), _maybe_corrupt(rng, json.dumps(payload))


def _generate_setup_files(rng):
    for file_id in range(0, 120, 2):
        symbols = rng.choices(SYMBOLS, k=rng.randrange(8))
        content = rng.choice(
            [
                "\r\n".join(filter(None, symbols)),
                json.dumps(_maybe_edge_case(rng, symbols, [1], [["A"]])),
            ]
        )
        yield file_id, "symbols", rng.choice(
            ["a.txt", "a.TXT", "b.txt/a.Json", "a.csv"]
        ), _maybe_corrupt(rng, content)
        keys = rng.choices(
            ["A", "X:AB", "m:c:X:AB", "m:s:A", "::", ""], k=rng.randrange(6)
        )
        entries = (
            f'"{key}": {json.dumps(_maybe_edge_case(rng, rng.choice(DAYS + INVALID_DAYS), 5))}'
            for key in keys
        )
        yield file_id + 1, "progress", ".progress.json", _maybe_corrupt(
            rng, "{" + ", ".join(entries) + "}"
        )


def _generate_packet_files(rng):
    for file_id in range(120):
        ticker = rng.choice(["A", "X:AB", "B.B", "A_1d"])
        extension = rng.choice(["csv", "json"])
        date_range = rng.choice(["2025-01-02", "2025-01-02_to_2025-13-45"])
        name = f"{_maybe_edge_case(rng, ticker, 'BxB')}_{rng.choice(['', '1d_', '5min_', '05min_'])}{date_range}.{extension}"
        bars = [
            [
                rng.randrange(4),
                *rng.choices([1, 2.5, 1e-7], k=4),
                *rng.choices([0, 3], k=3),
            ]
            for _ in range(3)
        ]
        bars[0] = _maybe_edge_case(
            rng, bars[0], bars[0][:7], [1.5, *bars[0][1:]], [1, "x", *bars[0][2:]]
        )
        content_by_format = {
            "csv": "\n".join(",".join(map(str, line)) for line in [BAR, [], *bars]),
            "json": json.dumps([dict(zip(BAR, bar)) for bar in bars], indent=2),
        }
        path = _maybe_edge_case(
            rng,
            f"data/stocks/{ticker}/{name}",
            f"stocks/{ticker}/{name}",
            f"d/s/{ticker}/{name}.tmp",
        )
        yield file_id, path, START + timedelta(days=rng.randrange(3)), _maybe_corrupt(
            rng, content_by_format[extension]
        )
