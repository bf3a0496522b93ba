WITH verdicts AS (
    SELECT
        delay IS NOT NULL AS labelled,
        labelled AND flight_date IS NOT NULL AND int_day_of_week IS NOT NULL AS dated,
        dated AND int_dep_delay IS NOT NULL AND dep_minutes IS NOT NULL AS timed,
        timed AND origin IS NOT NULL AS usable
    FROM (${typed_flights})
), stages AS (
    SELECT
        unnest([1, 2, 3, 4, 5]) AS stage_no,
        unnest(['read', 'labelled', 'dated', 'timed', 'usable']) AS stage,
        unnest([
            count(*), count(*) FILTER (labelled), count(*) FILTER (dated),
            count(*) FILTER (timed), count(*) FILTER (usable)
        ]) AS n_rows
    FROM verdicts
)
SELECT *, coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_dropped
FROM stages
