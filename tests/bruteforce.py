"""Plain-Python versions of the page jobs, written straight from their rules.

They walk every page one at a time on the test machine, which is only
possible for small sample folders; the Spark jobs must return the same rows.
"""

from __future__ import annotations

import re
from functools import cached_property

import pandas as pd

from factorlens.schemas import (
    INDEX_FIGURE_LABELS,
    KEY_NUMBER_LABELS,
    KEY_NUMBER_TEXT,
    RATING_BUCKETS,
    STATEMENT_LABELS,
)
from factorlens.sources.html_cells import count_tables, parse_cells

NUMBER = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
INTEGER = re.compile(r"^-?[0-9]+$")
COMPANY = "https://quotes.example.net/fundamentals/?epic="
RATINGS = ("https://research.example.org/uk/", "/research-ratings")


def num(text):
    if text is None:
        return None
    t = text.replace(",", "")
    return float(t) if NUMBER.match(t) else None


def integer(text):
    if text is None or not INTEGER.match(text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


class Page:
    def __init__(self, row):
        self.fetch_id = int(row["fetch_id"])
        self.url = row["url"]
        self.fetched_at = row["fetched_at"]
        self.tables: dict[int, dict[int, dict[int, str]]] = {}
        for t, r, c, _h, text in parse_cells(row["html"]):
            self.tables.setdefault(t, {}).setdefault(r, {})[c] = text
        self.n_tables = count_tables(row["html"])

    def table(self, idx):
        return self.tables.get(idx)

    @staticmethod
    def first_row(table, label):
        for r in sorted(table):
            if table[r].get(0) == label:
                return table[r]
        return None

    @staticmethod
    def first_col(row, text):
        cols = [c for c, v in row.items() if v == text]
        return min(cols) if cols else None


class Crawl:
    def __init__(self, base: str):
        self.base = base
        self.pages = pd.read_parquet(f"{base}/fetched_pages.parquet")
        self.sources = pd.read_parquet(f"{base}/index_sources.parquet")

    @cached_property
    def _usable(self):
        ok = self.pages[(self.pages.http_status == 200) & self.pages.fetch_error.isna()]
        ok = ok.sort_values(["url", "fetched_at", "fetch_id"]).groupby("url").tail(1)
        return {r["url"]: r for _, r in ok.iterrows()}

    def any_row(self, url):
        return bool((self.pages.url == url).any())

    def usable(self, url):
        row = self._usable.get(url)
        return None if row is None else Page(row)

    def enabled(self):
        return [r for _, r in self.sources.iterrows() if r["enabled"]]

    # -- index pages -----------------------------------------------------
    def index_rows(self, url_col):
        out = []
        for s in self.enabled():
            page = self.usable(s[url_col])
            t = page.table(1) if page else None
            if not t or 0 not in t:
                continue
            header = t[0]
            for r in sorted(k for k in t if k >= 1):
                row = {"index_name": s["index_name"], "priority": int(s["priority"]), "row_idx": r, "fetched_at": page.fetched_at}
                for label, name in INDEX_FIGURE_LABELS:
                    c = Page.first_col(header, label)
                    row[name] = None if c is None else t[r].get(c)
                out.append(row)
        return out

    def membership(self):
        best = {}
        for row in self.index_rows("constituents_url"):
            if not row["ticker"]:
                continue
            key = (row["priority"], row["row_idx"])
            if row["ticker"] not in best or key < best[row["ticker"]][0]:
                best[row["ticker"]] = (key, row)
        return {t: (row["name"], row["index_name"]) for t, (_, row) in best.items()}

    # -- company pages ---------------------------------------------------
    def statements(self, tickers):
        out, rejects = [], {}
        for ticker in tickers:
            url = COMPANY + ticker
            page = self.usable(url)
            if page is None:
                rejects[ticker] = "fetch_error" if self.any_row(url) else "no_page"
                continue
            if page.n_tables < 10:
                rejects[ticker] = "too_few_tables"
                continue
            t9 = page.table(9) or {}
            rd = Page.first_row(t9, "Reporting date")
            if rd is None:
                rejects[ticker] = "wrong_labels"
                continue
            header = t9.get(0, {})
            for c in sorted(k for k in header if k >= 1):
                row = {"ticker": ticker, "fiscal_year": integer(header[c]), "period_idx": c - 1}
                d = rd.get(c)
                row["reporting_date"] = d if d else None
                for label, name in STATEMENT_LABELS:
                    lr = Page.first_row(t9, label)
                    row[name] = num(lr.get(c)) if lr else None
                out.append(row)
        return out, rejects

    def details(self, tickers):
        out, rejects = {}, {}
        for ticker in tickers:
            url = COMPANY + ticker
            page = self.usable(url)
            if page is None:
                rejects[ticker] = "fetch_error" if self.any_row(url) else "no_page"
                continue
            if page.n_tables <= 3:
                rejects[ticker] = "too_few_tables"
                continue
            t2, t3 = page.table(2) or {}, page.table(3) or {}
            if Page.first_row(t2, "Name") is None or Page.first_row(t3, "Latest Share Price (p)") is None:
                rejects[ticker] = "wrong_labels"
                continue
            rec = {}
            for label, name in [("Sector", "sector"), ("Activites", "activity")]:
                r = Page.first_row(t2, label)
                rec[name] = r.get(1) if r else None
            firsts = {}
            for r in sorted(t3):
                for b in (0, 1):
                    lab = t3[r].get(2 * b)
                    if lab is not None and lab not in firsts:
                        firsts[lab] = t3[r].get(2 * b + 1)
            for label, name in KEY_NUMBER_LABELS:
                v = firsts.get(label)
                rec[name] = v if name in KEY_NUMBER_TEXT else num(v)
            out[ticker] = rec
        return out, rejects

    # -- ratings ---------------------------------------------------------
    def ratings(self, tickers, as_text=False):
        out, reasons = {}, {}
        for ticker in tickers:
            url = RATINGS[0] + ticker + RATINGS[1]
            page = self.usable(url)
            if page is None:
                reasons[ticker] = "fetch_error" if self.any_row(url) else "no_page"
                continue
            t8 = page.table(8)
            cur = Page.first_col(t8.get(0, {}), "Current") if t8 else None
            if cur is None:
                reasons[ticker] = "no_ratings_table"
                continue
            rec = {}
            for label, name in RATING_BUCKETS:
                r = Page.first_row(t8, label)
                cell = r.get(cur) if r else None
                rec[name] = cell if as_text else integer(cell)
            r = Page.first_row(t8, "Consensus")
            rec["consensus"] = r.get(cur) if r else None
            out[ticker] = rec
        return out, reasons


def average_rank(values, ascending=True):
    s = pd.Series([None if v is None else v for v in values], dtype="object")
    s = pd.to_numeric(s) if all(isinstance(v, (int, float)) or v is None for v in values) else s
    r = s.rank(method="average", ascending=ascending, na_option="keep")
    return [None if pd.isna(x) else float(x) for x in r]
