-- uses: take_daily_snapshot
FROM take_daily_snapshot
