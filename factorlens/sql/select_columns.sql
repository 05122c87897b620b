-- Snapshot history narrowed to six columns, repeats kept.
SELECT ticker, name, snapshot_ns, sector, market_cap, roce FROM fund_snapshots
