WITH worked AS (
    SELECT
        worker AS seller_code,
        week_start,
        shift_date,
        shift_date + try_cast(start_time AS TIME) AS begins,
        shift_date + (end_time < start_time)::INTEGER + try_cast(end_time AS TIME) AS ends
    FROM clean_shifts
    WHERE worker IS NOT NULL
        AND shift_date IS NOT NULL
        AND regexp_full_match(COLUMNS(['start_time', 'end_time']), '([01]\d|2[0-3])(:[0-5]\d){2}')
),
sweep AS (
    SELECT
        *,
        sum(step) OVER timeline AS open_shifts,
        epoch(lead(moment) OVER timeline - moment) AS seconds
    FROM (SELECT *, unnest([begins, ends]) AS moment, unnest([1, -1]) AS step FROM worked)
    WINDOW timeline AS (PARTITION BY seller_code, week_start ORDER BY moment)
)
SELECT
    seller_code,
    week_start,
    coalesce(sum(seconds) FILTER (open_shifts > 0), 0) / 3600 AS worked_hours,
    count(DISTINCT shift_date) AS worked_days
FROM sweep
GROUP BY ALL
