-- Each distinct nanosecond stamp as a timestamp and back.
SELECT snapshot_ns, make_timestamp(snapshot_ns // 1000) AS snapshot_ts,
       epoch_us(make_timestamp(snapshot_ns // 1000)) * 1000 AS ns_back
FROM (SELECT DISTINCT snapshot_ns FROM fund_snapshots)
