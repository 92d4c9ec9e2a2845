-- The bearings from `low` up to `high` have the `label`; north takes both open ends.
compass_sectors AS (
    SELECT string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW N', ' ')[i + 1] AS label,
        i * 22.5::DOUBLE AS centre,
        CASE WHEN i = 0 THEN '-inf'::DOUBLE ELSE centre - 11.25 END AS low,
        CASE WHEN i = 16 THEN 'inf'::DOUBLE ELSE centre + 11.25 END AS high
    FROM range(17) numbers(i)
)
