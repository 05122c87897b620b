-- Snapshot history without the index P/E text and index share count.
SELECT * EXCLUDE (index_pe_ratio, index_shares_in_issue) FROM fund_snapshots
