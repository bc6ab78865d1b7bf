WITH sized AS (
    SELECT doc_id, source,
           len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
           md5(concat_ws(':', '0', doc_id)) AS digest,
           ('0x' || digest[1:13])::BIGINT AS origin, ('0x' || digest[14:26])::BIGINT AS stride
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source
), levels AS (
    -- Words per unit of weight if all sources that fill up before this one are full.
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources
    WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
), targets AS (
    SELECT *, least(3 * source_size, weight * level)::DOUBLE AS target,
           coalesce(target / nullif(source_size, 0), 0) AS rate
    FROM sources, (SELECT max(level) AS level FROM levels)
), tried AS (
    SELECT doc_id, size, targets.*, draw,
           (origin + draw * stride) % (1::BIGINT << 52) / pow(2, 52) AS uniform,
           (floor(rate) + (uniform < rate - floor(rate))::INT)::BIGINT AS copies
    FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source,
         range(64) AS draws(draw)
), missed AS (
    SELECT *, abs(sum(size * copies) OVER (PARTITION BY source, draw) - target) AS apart,
           round(greatest(apart, 0.01 * target), 3) AS miss
    FROM tried
)
SELECT doc_id, size, source_size, target, size * copies AS taken, copies FROM missed
QUALIFY rank() OVER (PARTITION BY source ORDER BY miss, draw) = 1
