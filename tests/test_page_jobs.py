"""Page jobs equal plain-Python walks over the same pages (clean and dirty samples)."""

from __future__ import annotations

import re

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

from factorlens import jobs

from .bruteforce import COMPANY, Crawl, Page, average_rank, integer, num
from .conftest import data_dir
from .helpers import duck, duck_rows, norm, rows_of
from factorlens.schemas import KEY_NUMBER_LABELS, KEY_NUMBER_LEFT, KEY_NUMBER_RIGHT, KEY_NUMBER_TEXT, STATEMENT_LABELS
from factorlens.sources.html_cells import parse_cells
from factorlens.sql import load

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def sample(request):
    base = data_dir(request.param)
    return base, Crawl(base)


def _rows(dicts, cols):
    return sorted((tuple(norm(d[c]) for c in cols) for d in dicts), key=repr)


def test_index_membership(spark, sample):
    base, crawl = sample
    exp = sorted((t, n, i) for t, (n, i) in crawl.membership().items())
    got = sorted(tuple(r) for r in jobs.index_membership(spark, base).collect())
    assert got == exp


def test_statement_history_and_rejects(spark, sample):
    base, crawl = sample
    members = crawl.membership()
    stmts, rejects = crawl.statements(members)
    df = jobs.statement_history(spark, base)
    assert rows_of(df) == _rows(stmts, df.columns)
    got_rej = {r["ticker"]: r["reason"] for r in jobs.ingest_rejects(spark, base).collect() if r["stage"] == "statements"}
    assert got_rej == rejects


def test_fundamentals_snapshot(spark, sample):
    base, crawl = sample
    members = crawl.membership()
    details, rejects = crawl.details(members)
    exp = []
    for row in crawl.index_rows("fundamentals_url"):
        t = row["ticker"]
        if not t or t not in details:
            continue
        ns = int(pd.Timestamp(row["fetched_at"]).value)
        rec = {"ticker": t, "name": row["name"], "snapshot_ns": ns, "run_id": "run-test-0001"}
        for k in ("market_cap", "index_shares_in_issue", "index_dividend_yield"):
            from .bruteforce import num

            rec[k] = num(row[k])
        rec.update(details[t])
        exp.append(rec)
    df = jobs.fundamentals_snapshot(spark, base)
    assert rows_of(df) == _rows(exp, df.columns)
    got_rej = {r["ticker"]: r["reason"] for r in jobs.ingest_rejects(spark, base).collect() if r["stage"] == "snapshot"}
    assert got_rej == rejects


def test_profile_and_key_numbers(spark, sample):
    base, crawl = sample
    tickers = [u[len(COMPANY):] for u in crawl._usable if u.startswith(COMPANY)]
    details, _ = crawl.details(tickers)
    df = jobs.paired_kv_to_record(spark, base)
    got = {r["ticker"]: r for r in df.collect()}
    for t, rec in details.items():
        assert t in got
        assert all(norm(got[t][k]) == norm(v) for k, v in rec.items() if k in df.columns)


def test_ratings_and_scores(spark, sample):
    base, crawl = sample
    tickers = [u[len("https://research.example.org/uk/"):-len("/research-ratings")] for u in crawl._usable if u.endswith("/research-ratings")]
    ratings, _ = crawl.ratings(tickers)
    df = jobs.ratings_pivot(spark, base)
    assert rows_of(df) == _rows([{"ticker": t, **r} for t, r in ratings.items()], df.columns)
    scores = {}
    for t, r in ratings.items():
        parts = [r["buy"], r["overweight"], r["hold"], r["underweight"], r["sell"]]
        scores[t] = None if any(p is None for p in parts) else 3 * parts[0] + 2 * parts[1] + parts[2] - parts[3] - 4 * parts[4]
    assert {r["ticker"]: r["analyst_score"] for r in jobs.weighted_ratings(spark, base).collect()} == scores


def test_analyst_revisions(spark, sample):
    base, crawl = sample
    start, end = "https://research.example.org/uk/", "/research-ratings"
    exp = []
    for url in (u for u in crawl._usable if u.startswith(start) and u.endswith(end)):
        table = crawl.usable(url).table(8) or {}
        columns = {label: Page.first_col(table.get(0, {}), label) for label in ("3 Months Ago", "1 Month Ago", "Current")}
        if columns["Current"] is None:
            continue

        def cell(row, label):
            return (Page.first_row(table, row) or {}).get(columns[label])

        row = {"ticker": url[len(start) : -len(end)], "consensus_3m": cell("Consensus", "3 Months Ago"), "consensus_now": cell("Consensus", "Current")}
        for label, name in zip(columns, ("score_3m", "score_1m", "score_now")):
            counts = [integer(cell(rating, label)) for rating in ("Buy", "Overweight", "Hold", "Underweight", "Sell")]
            row[name] = None if None in counts else sum(w * c for w, c in zip((3, 2, 1, -1, -4), counts))
        row["score_change"] = None if None in (row["score_now"], row["score_3m"]) else row["score_now"] - row["score_3m"]
        exp.append(row)
    for row, rank in zip(exp, average_rank([r["score_change"] for r in exp], ascending=False)):
        row["change_rank"] = rank
    df = jobs.analyst_revisions(spark, base)
    assert rows_of(df) == _rows(exp, df.columns) and exp


def test_legacy_text_rating(spark, sample):
    base, crawl = sample
    tickers = [u[len("https://research.example.org/uk/"):-len("/research-ratings")] for u in crawl._usable if u.endswith("/research-ratings")]
    texts, _ = crawl.ratings(tickers, as_text=True)
    names = list(texts)
    scores = []
    for t in names:
        b, o, h = texts[t]["buy"], texts[t]["overweight"], texts[t]["hold"]
        scores.append(b * 3 + o * 2 + h if b and o and h else None)
    present = sorted({s for s in scores if s is not None})
    # rank text by code point, largest first
    order = {s: i for i, s in enumerate(sorted(present, reverse=True))}
    counts = pd.Series([s for s in scores if s is not None]).value_counts().to_dict()
    ranks = {}
    start = 0
    for s in sorted(present, reverse=True):
        n = counts[s]
        ranks[s] = start + (n + 1) / 2
        start += n
    exp = {t: (s, ranks.get(s)) for t, s in zip(names, scores)}
    got = {r["ticker"]: (r["legacy_score"], r["legacy_rank"]) for r in jobs.legacy_text_ratings(spark, base).collect()}
    assert got == exp and order is not None


def expected_overlay(short, crawl):
    """Overlay rows computed in plain Python from a shortlist frame."""
    ratings, reasons = crawl.ratings(list(short.ticker))
    kept = short[short.ticker.isin(list(ratings))].copy()
    for k in ("buy", "overweight", "hold", "underweight", "sell", "consensus"):
        kept[k] = [ratings[t][k] for t in kept.ticker]

    def score(r):
        parts = [r.buy, r.overweight, r.hold, r.underweight, r.sell]
        return None if any(p is None or pd.isna(p) for p in parts) else int(3 * r.buy + 2 * r.overweight + r.hold - r.underweight - 4 * r.sell)

    kept["analyst_score"] = [score(r) for r in kept.itertuples()]
    kept["analyst_rank"] = average_rank(list(kept.analyst_score), ascending=False)
    kept["final_score"] = [None if a is None or pd.isna(a) else a + c for a, c in zip(kept.analyst_rank, kept.composite_rank)]
    kept["final_rank"] = average_rank(list(kept.final_score), ascending=True)
    exp = [dict(r._asdict()) for r in kept.itertuples(index=False)]
    for e in exp:
        for k in ("buy", "overweight", "hold", "underweight", "sell", "analyst_score"):
            e[k] = None if e[k] is None or pd.isna(e[k]) else int(e[k])
        for k in ("analyst_rank", "final_score", "final_rank"):
            e[k] = None if e[k] is None or pd.isna(e[k]) else float(e[k])
    return exp, reasons


def test_reject_isolation(spark, sample):
    base, crawl = sample
    tickers = sorted(set(pd.read_parquet(f"{base}/fund_snapshots.parquet").ticker))
    _, srej = crawl.statements(tickers)
    _, drej = crawl.details(tickers)
    exp = {}
    for t in tickers:
        reasons = [r for r in (srej.get(t), drej.get(t)) if r]
        if reasons:
            order = ["no_page", "fetch_error", "too_few_tables", "wrong_labels"]
            exp[t] = min(reasons, key=order.index)
    got = {r["ticker"]: r["reason"] for r in jobs.reject_isolation(spark, base).collect()}
    assert got == exp


def test_streams_equal_batch_results(spark, sample):
    base, _ = sample
    assert rows_of(jobs.snapshot_stream_latest(spark, base)) == duck_rows(duck(base), load("last_per_key"))
    crawl = Crawl(base)
    exp = []
    for url in crawl._usable:
        page = crawl.usable(url)
        for t, rows in page.tables.items():
            for r, cols in rows.items():
                for c, text in cols.items():
                    exp.append((url, page.fetch_id, t, r, c, text))
    got = sorted((r["url"], r["fetch_id"], r["table_idx"], r["row_idx"], r["col_idx"], r["text"]) for r in jobs.page_stream_extract(spark, base).collect())
    assert got == sorted(exp)


def _screen_universe(base):
    """Joined latest rows with measures, from the screen's SQL statement minus its cut."""
    sql = load("value_quality_screen")
    head = sql.split("SELECT ticker, name, snapshot_ns, fiscal_year")[0]
    return duck(base).execute(head.replace("), r1 AS (", "), unused AS (", 1).rsplit(", unused AS (", 1)[0] + " SELECT * FROM y").df()


def test_universe_coverage(spark, sample):
    base, crawl = sample
    members = crawl.membership()
    snaps = set(pd.read_parquet(f"{base}/fund_snapshots.parquet").ticker)
    stmts = set(pd.read_parquet(f"{base}/balance_history.parquet").ticker)
    usable = set(crawl._usable)
    exp = sorted(
        (t, idx, t in snaps, t in stmts, COMPANY + t in usable, f"https://research.example.org/uk/{t}/research-ratings" in usable)
        for t, (_, idx) in members.items()
    )
    assert sorted(tuple(r) for r in jobs.universe_coverage(spark, base).collect()) == exp


def test_statement_merge_upsert(spark, sample):
    base, crawl = sample
    fresh, _ = crawl.statements(crawl.membership())
    old = pq.read_table(f"{base}/balance_history.parquet").to_pylist()
    refreshed = {r["ticker"] for r in fresh}
    kept = [r for r in old if r["ticker"] not in refreshed]
    df = jobs.statement_merge_upsert(spark, base)
    assert rows_of(df) == _rows(kept + fresh, df.columns)


def test_membership_rejects(spark, sample):
    base, crawl = sample
    exp = {}
    for s in crawl.enabled():
        url = s["constituents_url"]
        page = crawl.usable(url)
        if page is None:
            exp[url] = "fetch_error" if crawl.any_row(url) else "no_page"
        elif page.table(1) is None:
            exp[url] = "too_few_tables"
    got = {r["url"]: r["reason"] for r in jobs.ingest_rejects(spark, base).collect() if r["stage"] == "membership"}
    assert got == exp


def _company_pages(crawl):
    return {u[len(COMPANY):]: crawl.usable(u) for u in crawl._usable if u.startswith(COMPANY)}


def _index_pages(crawl):
    return {u: crawl.usable(u) for u in crawl._usable if re.search(r"/indices/[^/]+/fundamentals$", u)}


def test_company_table_reshapes(spark, sample):
    base, crawl = sample
    pages = _company_pages(crawl)
    by_pos, renamed, skipped, parsed, profiles, stmts = [], [], [], [], [], []
    for t, p in pages.items():
        t3, t2, t9 = p.table(3), p.table(2), p.table(9)
        for r, cells in (t3 or {}).items():
            for b in (0, 1):
                by_pos.append((t, r, b, cells.get(2 * b), cells.get(2 * b + 1)))
        for r, cells in (t2 or {}).items():
            lab = cells.get(0)
            renamed.append((t, r, "Activity" if lab == "Activites" else lab, cells.get(1)))
        if t2 is not None:
            rec = [t]
            for lab in ("Name", "Sector", "Activites"):
                row = Page.first_row(t2, lab)
                rec.append(row.get(1) if row else None)
            profiles.append(tuple(rec))
        for r, cells in (t9 or {}).items():
            for c, text in cells.items():
                if r >= 1:
                    skipped.append((t, r, c, text))
                v = num(text)
                parsed.append((t, r, c, text, v, v is not None))
    def same(df, exp):
        assert sorted((tuple(x) for x in df.collect()), key=repr) == sorted(exp, key=repr)

    same(jobs.select_by_position(spark, base), by_pos)
    same(jobs.rename_columns(spark, base), renamed)
    same(jobs.skip_leading_rows(spark, base), skipped)
    same(jobs.parse_numeric_cells(spark, base), parsed)
    same(jobs.kv_to_record(spark, base), profiles)


def test_statement_transpose_over_all_company_pages(spark, sample):
    base, crawl = sample
    exp = []
    for t, p in _company_pages(crawl).items():
        t9 = p.table(9) or {}
        rd = Page.first_row(t9, "Reporting date")
        if rd is None:
            continue
        header = t9.get(0, {})
        for c in sorted(k for k in header if k >= 1):
            row = {"ticker": t, "fiscal_year": integer(header[c]), "period_idx": c - 1, "reporting_date": rd.get(c) or None}
            for label, name in STATEMENT_LABELS:
                lr = Page.first_row(t9, label)
                row[name] = num(lr.get(c)) if lr else None
            exp.append(row)
    df = jobs.statement_transpose(spark, base)
    assert rows_of(df) == _rows(exp, df.columns)


def test_index_page_jobs(spark, sample):
    base, crawl = sample
    dropped, promoted = [], []
    for url, p in _index_pages(crawl).items():
        t1 = p.table(1) or {}
        header = t1.get(0, {})
        for r, cells in t1.items():
            for c, text in cells.items():
                if c != 6:
                    dropped.append((url, r, c, text))
                if r >= 1:
                    promoted.append((url, r, c, header.get(c), text))
    got = sorted((r["url"], r["row_idx"], r["col_idx"], r["text"]) for r in jobs.drop_by_position(spark, base).collect())
    assert got == sorted(dropped)
    assert sorted((tuple(x) for x in jobs.promote_header(spark, base).collect()), key=repr) == sorted(promoted, key=repr)
    rows = crawl.index_rows("fundamentals_url")
    exp_union = [(r["priority"], r["index_name"], r["row_idx"], r["ticker"], r["name"]) for r in rows]
    assert sorted((tuple(x) for x in jobs.union_sources(spark, base).collect()), key=repr) == sorted(exp_union, key=repr)
    stamps = sorted(((r["index_name"], r["ticker"], pd.Timestamp(r["fetched_at"]).to_pydatetime()) for r in rows), key=repr)
    got_stamps = sorted(((r["index_name"], r["ticker"], r["snapshot_ts"].replace(tzinfo=None)) for r in jobs.snapshot_stamp(spark, base).collect()), key=repr)
    assert got_stamps == stamps
    best = {}
    for r in rows:
        if r["ticker"] is None:
            continue
        k = (r["priority"], r["row_idx"])
        if r["ticker"] not in best or k < best[r["ticker"]][0]:
            best[r["ticker"]] = (k, r)
    exp_best = sorted(((t, r["index_name"], r["name"], num(r["market_cap"])) for t, (_, r) in best.items()), key=repr)
    assert sorted((tuple(x) for x in jobs.dedup_by_priority(spark, base).collect()), key=repr) == exp_best
    tags = sorted(
        ((r["index_name"], r["row_idx"], r["ticker"], r["name"]) for r in crawl.index_rows("constituents_url") if r["ticker"]),
        key=repr,
    )
    assert sorted((tuple(x) for x in jobs.tag_source(spark, base).collect()), key=repr) == tags


def test_html_table_extract_covers_every_fetch(spark, sample):
    base, crawl = sample
    pages = crawl.pages[crawl.pages.html.notna()].drop_duplicates("fetch_id")
    exp = []
    for _, row in pages.iterrows():
        for t, r, c, h, text in parse_cells(row["html"]):
            exp.append((int(row["fetch_id"]), row["url"], t, r, c, h, text))
    got = sorted((tuple(x) for x in jobs.html_table_extract(spark, base).collect()), key=repr)
    assert got == sorted(exp, key=repr)


def _blocks(page, blocks, labels):
    t3 = page.table(3) or {}
    firsts = {}
    for r in sorted(t3):
        for b in blocks:
            lab = t3[r].get(2 * b)
            if lab is not None and lab not in firsts:
                firsts[lab] = t3[r].get(2 * b + 1)
    return {name: (firsts.get(label) if name in KEY_NUMBER_TEXT else num(firsts.get(label))) for label, name in labels}


def test_profile_blocks_and_index_details(spark, sample):
    base, crawl = sample
    details = {}
    for t, p in _company_pages(crawl).items():
        if p.table(2) is None or p.table(3) is None:
            continue
        rec = {"ticker": t}
        for lab, name in (("Sector", "sector"), ("Activites", "activity")):
            row = Page.first_row(p.table(2), lab)
            rec[name] = row.get(1) if row else None
        rec.update(_blocks(p, (0,), KEY_NUMBER_LEFT))
        rec.update(_blocks(p, (1,), KEY_NUMBER_RIGHT))
        details[t] = rec
    df = jobs.join_profile_blocks(spark, base)
    assert rows_of(df) == _rows(list(details.values()), df.columns)
    exp = []
    for r in crawl.index_rows("fundamentals_url"):
        if r["ticker"] in details:
            exp.append(
                {
                    **details[r["ticker"]],
                    "index_name": r["index_name"],
                    "name": r["name"],
                    "market_cap": num(r["market_cap"]),
                    "index_shares_in_issue": num(r["index_shares_in_issue"]),
                    "index_dividend_yield": num(r["index_dividend_yield"]),
                }
            )
    df = jobs.join_index_details(spark, base)
    assert rows_of(df) == _rows(exp, df.columns)


def test_coerce_numeric_columns(spark, sample):
    base, crawl = sample
    stats = {label: [0, 0] for label, _ in KEY_NUMBER_LABELS}
    for p in _company_pages(crawl).values():
        t3 = p.table(3) or {}
        firsts = {}
        for r in sorted(t3):
            for b in (0, 1):
                lab = t3[r].get(2 * b)
                if lab is not None and lab not in firsts:
                    firsts[lab] = t3[r].get(2 * b + 1)
        for label in stats:
            v = firsts.get(label)
            if v:
                stats[label][0] += 1
                stats[label][1] += num(v) is None
    exp = sorted((label, n_bad == 0, n, n_bad) for label, (n, n_bad) in stats.items())
    assert sorted(tuple(r) for r in jobs.coerce_numeric_columns(spark, base).collect()) == exp


def test_table_scan(spark, sample):
    base, _ = sample
    rows = pq.read_table(f"{base}/fund_snapshots.parquet").to_pylist()
    exp = []
    for r in rows:
        r = {k: (None if isinstance(v, float) and v != v else v) for k, v in r.items()}
        r["snapshot_ts"] = pd.Timestamp(r.pop("snapshot_ns") // 1000, unit="us").to_pydatetime()
        exp.append(r)
    df = jobs.table_scan(spark, base)
    assert rows_of(df) == _rows(exp, df.columns)


def test_union_drifting_schemas_keeps_every_label(spark, sample):
    base, crawl = sample
    labels, cells = set(), {}
    for t, p in _company_pages(crawl).items():
        t9 = p.table(9) or {}
        seen = set()
        for c, text in t9.get(0, {}).items():
            if c >= 1:
                cells[(t, c - 1, "fiscal_year")] = text
        for r in sorted(k for k in t9 if k >= 1):
            lab = t9[r].get(0)
            if not lab or lab in seen:
                continue
            seen.add(lab)
            col = "_".join(re.sub(r"[^A-Za-z0-9]+", " ", lab).split()).lower()
            labels.add(col)
            for c, text in t9[r].items():
                if c >= 1:
                    cells[(t, c - 1, col)] = text
    df = jobs.union_drifting_schemas(spark, base)
    assert df.columns[:3] == ["ticker", "period_idx", "fiscal_year"] and set(df.columns[3:]) == labels
    got = {(r["ticker"], r["period_idx"]): r for r in df.collect()}
    missing = ("", "-", "n/a")
    texts = {col for (_, _, col), text in cells.items() if text not in missing and num(text) is None}
    for (t, period, col), text in cells.items():
        value = got[(t, period)][col]
        if col == "fiscal_year":
            assert value == integer(text)
        elif col in texts:  # one value that is no number keeps the whole column as text
            assert value == (None if text in missing else text)
        else:
            assert norm(value) == norm(num(text))


def test_snapshot_staleness(spark, sample):
    base, crawl = sample
    snaps = pd.read_parquet(f"{base}/fund_snapshots.parquet")
    newest = int(snaps.snapshot_ns.max())
    latest = snaps.groupby("ticker").snapshot_ns.max().to_dict()
    exp = []
    for t, (_, idx) in crawl.membership().items():
        ns = latest.get(t)
        days = None if ns is None else (newest - int(ns)) / 86_400e9
        exp.append((t, idx, None if ns is None else int(ns), norm(days), days is None or days > 30))
    got = [(r["ticker"], r["index_name"], r["latest_ns"], norm(r["days_behind"]), r["stale"]) for r in jobs.snapshot_staleness(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)


def test_every_member_is_kept_or_rejected(spark, sample):
    base, _ = sample
    pages = jobs.read_pages(spark, base)
    members = jobs._members(spark, base, pages)
    from factorlens.plans import ingest

    cp = ingest.company_pages(members, pages)
    figures = ingest.source_tables(jobs.read_sources(spark, base), pages, "fundamentals_url")
    stmts, rejects = ingest.statement_history(cp)
    kept = {r["ticker"] for r in stmts.select("ticker").distinct().collect()}
    rejected = {r["ticker"] for r in rejects.collect()}
    everyone = {r["ticker"] for r in members.collect()}
    assert kept | rejected == everyone and not kept & rejected
    snap, snap_rejects = ingest.fundamentals_snapshot(figures, cp, "r")
    detailed = {r["ticker"] for r in ingest.company_details(cp).collect()} & everyone
    assert detailed | {r["ticker"] for r in snap_rejects.collect()} == everyone


def test_union_drifting_schemas_on_built_pages(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa

    # two made-up company pages: statement tables with different, partly empty label rows
    def page(rows):
        tables = "".join("<table><tr><td>x</td></tr></table>" for _ in range(9))
        body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
        return f"<html><body>{tables}<table>{body}</table></body></html>"

    pages = [
        ("AAA", page([["(m)", "2024", "2023"], ["Reporting date", "31 Mar 2024", ""], ["Cash", "1,000", "-"], ["Note only"]])),
        ("BB.", page([["(m)", "2022"], ["Reporting date", "30 Jun 2022"], ["Turnover", "12.5"], ["Cash", "7"], ["Cash", "9"]])),
    ]
    table = pa.table(
        {
            "fetch_id": pa.array([1, 2], pa.int64()),
            "url": [f"https://quotes.example.net/fundamentals/?epic={t}" for t, _ in pages],
            "fetched_at": pa.array([dt.datetime(2024, 12, 1)] * 2, pa.timestamp("us")),
            "http_status": pa.array([200, 200], pa.int32()),
            "fetch_error": pa.array([None, None], pa.string()),
            "html": [h for _, h in pages],
        }
    )
    pq.write_table(table, str(tmp_path / "fetched_pages.parquet"))
    df = jobs.union_drifting_schemas(spark, str(tmp_path))
    assert df.columns == ["ticker", "period_idx", "fiscal_year", "reporting_date", "cash", "note_only", "turnover"]
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == sorted(
        [
            ("AAA", 0, 2024, "31 Mar 2024", 1000.0, None, None),
            ("AAA", 1, 2023, None, None, None, None),
            ("BB.", 0, 2022, "30 Jun 2022", 7.0, None, 12.5),
        ],
        key=repr,
    )
