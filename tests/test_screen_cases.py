"""The screen and overlay on small fixed cases."""

from __future__ import annotations

import pytest

from factorlens.plans import screen

# A published historic screen run: ticker, composite rank, buy/overweight/hold/underweight/sell,
# then the old text score, its analyst rank and final rank, then the arithmetic score, its
# analyst rank and final rank.
HISTORIC_RUN = [
    ("WIZZ", 12.0, (8, 0, 5, 0, 1), "888005", 3.0, 1.0, 25, 6.5, 5.0),
    ("GOG", 6.0, (5, 0, 4, 0, 1), "555004", 11.0, 2.0, 15, 12.0, 3.5),
    ("ULVR", 13.5, (7, 2, 5, 0, 1), "777225", 4.0, 3.0, 26, 4.5, 3.5),
    ("CEY", 18.0, (9, 0, 4, 0, 0), "999004", 1.0, 4.5, 31, 1.5, 7.0),
    ("CRST", 11.0, (5, 1, 3, 0, 0), "555113", 8.0, 4.5, 20, 8.0, 6.0),
    ("HWDN", 10.0, (5, 0, 5, 0, 3), "555005", 10.0, 6.0, 8, 18.0, 15.0),
    ("BKG", 3.0, (3, 0, 5, 0, 3), "333005", 19.0, 7.5, 2, 23.0, 9.0),
    ("PSN", 4.0, (3, 0, 6, 1, 3), "333006", 18.0, 7.5, 2, 23.0, 12.0),
    ("DCG", 2.0, (2, 1, 4, 0, 0), "222114", 21.0, 9.0, 12, 15.5, 2.0),
    ("FXPO", 1.0, (2, 0, 7, 1, 3), "222007", 22.5, 10.0, 0, 26.0, 12.0),
    ("JUP", 7.0, (3, 0, 9, 1, 4), "333009", 17.0, 11.0, 1, 25.0, 17.0),
    ("MGAM", 15.0, (5, 0, 3, 1, 0), "555003", 12.0, 12.0, 17, 10.0, 8.0),
    ("JD.", 16.0, (5, 0, 1, 0, 0), "555001", 13.0, 13.5, 16, 11.0, 12.0),
    ("NXT", 9.0, (3, 0, 11, 2, 6), "3330011", 20.0, 13.5, -6, 27.0, 20.0),
    ("RDW", 13.5, (4, 0, 2, 0, 0), "444002", 16.0, 15.0, 14, 13.5, 12.0),
    ("TW.", 25.5, (7, 1, 5, 1, 0), "777115", 5.0, 16.0, 27, 3.0, 16.0),
    ("DNLM", 17.0, (4, 0, 6, 0, 4), "444006", 14.0, 17.0, 2, 23.0, 23.0),
    ("ASHM", 22.5, (5, 1, 13, 0, 1), "5551113", 9.0, 18.5, 26, 4.5, 12.0),
    ("PAGE", 25.5, (7, 0, 5, 0, 2), "777005", 6.0, 18.5, 18, 9.0, 18.0),
    ("REL", 30.0, (8, 1, 3, 0, 1), "888113", 2.0, 20.5, 25, 6.5, 21.0),
    ("BWY", 5.0, (10, 0, 2, 1, 0), "101010002", 27.0, 20.5, 31, 1.5, 1.0),
    ("SMWH", 19.5, (4, 0, 4, 0, 1), "444004", 15.0, 22.0, 12, 15.5, 19.0),
    ("POLY", 30.0, (6, 0, 5, 1, 2), "666005", 7.0, 23.0, 14, 13.5, 26.0),
    ("IGG", 19.5, (2, 0, 3, 0, 1), "222003", 25.0, 24.0, 5, 20.5, 23.0),
    ("HAS", 22.5, (2, 0, 7, 0, 2), "222007", 22.5, 25.0, 5, 20.5, 25.0),
    ("ALFA", 21.0, (1, 0, 3, 0, 0), "111003", 26.0, 26.0, 6, 19.0, 23.0),
    ("CARD", 27.0, (2, 0, 4, 0, 0), "222004", 24.0, 27.0, 10, 17.0, 27.0),
]


@pytest.fixture(scope="module")
def historic(spark):
    short = spark.createDataFrame(
        [(t, i + 1, c) for i, (t, c, *_rest) in enumerate(HISTORIC_RUN)], "ticker string, shortlist_pos int, composite_rank double"
    )
    ratings = spark.createDataFrame(
        [(t, *counts, "Buy") for t, _c, counts, *_rest in HISTORIC_RUN],
        "ticker string, buy int, overweight int, hold int, underweight int, sell int, consensus string",
    )
    texts = spark.createDataFrame(
        [(t, str(b), str(o), str(h)) for t, _c, (b, o, h, _u, _s), *_rest in HISTORIC_RUN],
        "ticker string, buy string, overweight string, hold string",
    )
    return short, ratings, texts


def test_old_text_scores_reproduce_the_historic_run(historic):
    short, ratings, texts = historic
    got = {r["ticker"]: r for r in screen.rate_shortlist(short, ratings, legacy_texts=texts).collect()}
    for t, _c, _counts, score, arank, frank, *_ in HISTORIC_RUN:
        assert (got[t]["analyst_score"], got[t]["analyst_rank"], got[t]["final_rank"]) == (score, arank, frank), t


def test_arithmetic_scores_give_the_corrected_ranks(historic):
    short, ratings, _ = historic
    got = {r["ticker"]: r for r in screen.rate_shortlist(short, ratings).collect()}
    for t, *_, score, arank, frank in HISTORIC_RUN:
        assert (got[t]["analyst_score"], got[t]["analyst_rank"], got[t]["final_rank"]) == (score, arank, frank), t


# invented companies covering ties, a dotted ticker, a zero divisor, a missing factor and two negatives
EDGE = [
    ("AAA", 900.0, 200.0, 100.0, 100.0, 30.0, 1000.0, 10.0, 3.5, 2.0, 2.0),
    ("BB.", 1800.0, 400.0, 200.0, 200.0, 20.0, 2000.0, 10.0, 3.5, 3.5, 3.5),
    ("CCC", 450.0, 100.0, 50.0, 100.0, 20.0, 500.0, 20.0, 1.0, 3.5, 1.0),
    ("DDD", 950.0, 100.0, 50.0, 50.0, 40.0, 1000.0, 5.0, 6.0, 1.0, 3.5),
    ("EEE", 1000.0, 100.0, 100.0, -20.0, 5.0, 1000.0, -2.0, 7.0, 6.0, 6.0),
    ("FFF", 100.0, 50.0, 150.0, 10.0, 10.0, 0.0, None, None, 5.0, None),
    ("GGG", 500.0, 100.0, 100.0, 40.0, None, 500.0, 8.0, 5.0, None, None),
    ("HHH", 100.0, 50.0, 350.0, -30.0, 1.0, -200.0, 15.0, 2.0, 7.0, 5.0),
]


@pytest.fixture(scope="module")
def edge_universe(spark):
    return spark.createDataFrame(
        [row[:6] for row in EDGE],
        "ticker string, market_cap double, total_liabilities double, cash double, operating_profit double, roce double",
    )


def test_edge_case_ranks(edge_universe):
    ranked = screen.rank_factors(screen.with_measures(edge_universe))
    got = {r["ticker"]: r for r in ranked.collect()}
    for t, *_, ev, ey, vr, qr, cr in EDGE:
        r = got[t]
        assert (r["enterprise_value"], r["earnings_yield"], r["value_rank"], r["quality_rank"], r["composite_rank"]) == (ev, ey, vr, qr, cr), t
    top3 = [r["ticker"] for r in screen.shortlist(ranked, 3).orderBy("shortlist_pos").collect()]
    assert top3 == ["CCC", "AAA", "BB."]
    top7 = [r["ticker"] for r in screen.shortlist(ranked, 7).orderBy("shortlist_pos").collect()]
    assert top7[-1] == "FFF"


def test_edge_case_ranks_with_infinite_yield(edge_universe):
    ranked = screen.rank_factors(screen.with_measures(edge_universe, on_zero="inf"))
    got = {r["ticker"]: r["composite_rank"] for r in ranked.collect()}
    assert [got[row[0]] for row in EDGE] == [3.0, 4.5, 1.0, 4.5, 7.0, 2.0, None, 6.0]
