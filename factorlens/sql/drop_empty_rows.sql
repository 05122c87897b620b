-- Screen history rows that hold at least one value.
SELECT * FROM screen_history
WHERE NOT (ticker IS NULL AND name IS NULL AND snapshot_ns IS NULL AND sector IS NULL
  AND (market_cap IS NULL OR isnan(market_cap)) AND (roce IS NULL OR isnan(roce))
  AND (operating_profit IS NULL OR isnan(operating_profit)) AND (enterprise_value IS NULL OR isnan(enterprise_value))
  AND (value_rank IS NULL OR isnan(value_rank)) AND (quality_rank IS NULL OR isnan(quality_rank))
  AND (composite_rank IS NULL OR isnan(composite_rank)) AND consensus IS NULL
  AND (final_rank IS NULL OR isnan(final_rank)) AND run_id IS NULL)
