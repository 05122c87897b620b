"""Declared schemas, column lists and page label maps.

Raw page text is kept in one long-form schema (cells); every typed table is
projected from it through the label maps below, so a page whose labels drift
never changes a stored schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Stored tables
# ---------------------------------------------------------------------------

SNAPSHOT_COLUMNS = [
    ("ticker", T.StringType()),
    ("name", T.StringType()),
    ("market_cap", T.DoubleType()),
    ("index_shares_in_issue", T.DoubleType()),
    ("index_dividend_yield", T.DoubleType()),
    ("index_pe_ratio", T.StringType()),
    ("snapshot_ns", T.LongType()),
    ("share_price", T.DoubleType()),
    ("page_market_cap", T.DoubleType()),
    ("shares_in_issue", T.DoubleType()),
    ("pe_ratio", T.DoubleType()),
    ("dividends_per_share", T.DoubleType()),
    ("dividend_yield", T.DoubleType()),
    ("dividend_cover", T.DoubleType()),
    ("nav_per_share", T.DoubleType()),
    ("earnings_per_share", T.DoubleType()),
    ("high_low_52w", T.StringType()),
    ("sector", T.StringType()),
    ("activity", T.StringType()),
    ("net_gearing", T.DoubleType()),
    ("gross_gearing", T.DoubleType()),
    ("debt_ratio", T.DoubleType()),
    ("debt_to_equity", T.DoubleType()),
    ("assets_to_equity", T.DoubleType()),
    ("cash_to_equity", T.DoubleType()),
    ("price_to_book", T.DoubleType()),
    ("roce", T.DoubleType()),
    ("eps_growth", T.DoubleType()),
    ("dps_growth", T.DoubleType()),
    ("run_id", T.StringType()),
]
SNAPSHOT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SNAPSHOT_COLUMNS])

# Statement line items as the company page labels them, in page order, with
# the stored column each one fills.  The labels (spelling included) must
# match the source pages exactly.
STATEMENT_LABELS = [
    ("Tangible assets", "tangible_assets"),
    ("Intangible asssets and goodwill", "intangible_assets"),
    ("Investments and other non-current assets", "other_non_current_assets"),
    ("Total non-current assets", "total_non_current_assets"),
    ("Inventory / Work in progress", "inventory"),
    ("Trade and other receivables", "receivables"),
    ("Cash and Equivalents", "cash"),
    ("Other current assets and asset held for resale", "other_current_assets"),
    ("Total of all ASSETS", "total_assets"),
    ("Short term liabilities", "short_term_liabilities"),
    ("Long term liabilities", "long_term_liabilities"),
    ("Other liabilites / pension etc", "other_liabilities"),
    ("Total of all LIABILITIES", "total_liabilities"),
    ("Net assets", "net_assets"),
    ("Share Capital", "share_capital"),
    ("Minority Interests", "minority_interests"),
    ("Retained earnings", "retained_earnings"),
    ("Share premium account", "share_premium"),
    ("Other Equity", "other_equity"),
    ("Total EQUITY", "total_equity"),
    ("Cash from operating activities", "operating_cash_flow"),
    ("Cashflow before financing", "cash_flow_before_financing"),
    ("Increase / Decrease in Cash", "change_in_cash"),
    ("Turnover", "turnover"),
    ("Cost of sales", "cost_of_sales"),
    ("Gross Profit", "gross_profit"),
    ("Operating Profit", "operating_profit"),
    ("Pre-Tax profit", "pre_tax_profit"),
    ("Profit / Loss for the year", "net_profit"),
]
STATEMENT_AMOUNTS = [c for _, c in STATEMENT_LABELS]
REPORTING_DATE_LABEL = "Reporting date"

STATEMENT_COLUMNS = [
    ("ticker", T.StringType()),
    ("fiscal_year", T.IntegerType()),
    ("reporting_date", T.StringType()),
    ("period_idx", T.IntegerType()),
] + [(c, T.DoubleType()) for c in STATEMENT_AMOUNTS]
STATEMENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in STATEMENT_COLUMNS])

SCREEN_HISTORY_COLUMNS = [
    ("ticker", T.StringType()),
    ("name", T.StringType()),
    ("snapshot_ns", T.LongType()),
    ("sector", T.StringType()),
    ("market_cap", T.DoubleType()),
    ("roce", T.DoubleType()),
    ("operating_profit", T.DoubleType()),
    ("enterprise_value", T.DoubleType()),
    ("value_rank", T.DoubleType()),
    ("quality_rank", T.DoubleType()),
    ("composite_rank", T.DoubleType()),
    ("consensus", T.StringType()),
    ("final_rank", T.DoubleType()),
    ("run_id", T.StringType()),
]
SCREEN_HISTORY_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SCREEN_HISTORY_COLUMNS])

MEMBERSHIP_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("index_name", T.StringType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# ---------------------------------------------------------------------------
# Page label maps
# ---------------------------------------------------------------------------

# Key-number table of a company page: left block (cells 0 and 1), then right
# block (cells 2 and 3), each label with the snapshot column it fills.
KEY_NUMBER_LEFT = [
    ("Latest Share Price (p)", "share_price"),
    ("Market Capitalisation (m)", "page_market_cap"),
    ("Share in issue (m)", "shares_in_issue"),
    ("P/E Ratio", "pe_ratio"),
    ("Total dividends per share (p)", "dividends_per_share"),
    ("Dividend Yield (%)", "dividend_yield"),
    ("Dividend cover (x)", "dividend_cover"),
    ("NAV per share (p)", "nav_per_share"),
    ("Earning per share (p)", "earnings_per_share"),
    ("52 week high / low", "high_low_52w"),
]
KEY_NUMBER_RIGHT = [
    ("Net Gearing (%)", "net_gearing"),
    ("Gross Gearing (%)", "gross_gearing"),
    ("Debt Ratio", "debt_ratio"),
    ("Debt-to-Equity Ratio", "debt_to_equity"),
    ("Assets / Equity Ratio", "assets_to_equity"),
    ("Cash / Equity Ratio", "cash_to_equity"),
    ("Price to book value", "price_to_book"),
    ("ROCE (%)", "roce"),
    ("EPS Growth (%)", "eps_growth"),
    ("DPS Growth (%)", "dps_growth"),
]
KEY_NUMBER_LABELS = KEY_NUMBER_LEFT + KEY_NUMBER_RIGHT
# Key numbers kept as text rather than parsed.
KEY_NUMBER_TEXT = {"high_low_52w"}

# Company profile table: label -> column.  "Activites" is the page's spelling.
PROFILE_LABELS = [("Name", "name"), ("Sector", "sector"), ("Activites", "activity")]

# Index fundamentals table header labels -> columns.
INDEX_FIGURE_LABELS = [
    ("Epic", "ticker"),
    ("Name", "name"),
    ("MarketCap (m)", "market_cap"),
    ("Shares inissue (m)", "index_shares_in_issue"),
    ("DividendYield %", "index_dividend_yield"),
    ("P/Eratio", "index_pe_ratio"),
]
INDEX_NUMERIC = {"market_cap", "index_shares_in_issue", "index_dividend_yield"}

# Ratings table: row labels -> count columns, plus the consensus row.
RATING_BUCKETS = [
    ("Buy", "buy"),
    ("Overweight", "overweight"),
    ("Hold", "hold"),
    ("Underweight", "underweight"),
    ("Sell", "sell"),
]
CONSENSUS_LABEL = "Consensus"
CURRENT_PERIOD_LABEL = "Current"

# Default analyst weights for buy, overweight, hold, underweight and sell.
DEFAULT_RATING_WEIGHTS = {"buy": 3, "overweight": 2, "hold": 1, "underweight": -1, "sell": -4}
