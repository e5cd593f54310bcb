"""SQL text shared by the reference queries of the plans.

These statements restate what each job returns in plain SQL over the same
tables (registered as views under their table names). Tests run them in
DuckDB and compare with the Spark jobs. They are written independently of
the Spark plans: grouping sets become a cross join with a mask list, parsing
uses 1-based list indexing.
"""

from __future__ import annotations

# Parsed bus records: one per bus position, as the parse operator defines.
PARSED_RECORDS_CTE = r"""
bus AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset)
         topic, kafka_partition, kafka_offset, line, received_at
  FROM game_log
), split AS (
  SELECT *, string_split(regexp_replace(replace(line, chr(0), ''), '\t+$', ''), chr(9)) AS f
  FROM bus
), typed AS (
  SELECT *, CASE WHEN len(f) >= 3 THEN f[3] END AS rec_type, len(f) AS n FROM split
), classified AS (
  SELECT *,
    CASE WHEN n < 3 THEN 'short'
         WHEN rec_type NOT IN ('1', '2', '3', '4') THEN NULL
         WHEN n < CASE rec_type WHEN '1' THEN 22 WHEN '2' THEN 17 WHEN '3' THEN 27 ELSE 16 END
           THEN 'short'
         WHEN NOT coalesce(regexp_full_match(f[4], '[0-9]+'), false) THEN 'bad_time'
         WHEN rec_type = '3'
              AND NOT coalesce(regexp_full_match(f[25], '-?[0-9]+(\.[0-9]+)?'), false)
           THEN 'bad_number'
         WHEN rec_type = '1'
              AND NOT (coalesce(regexp_full_match(f[8], '-?[0-9]+(\.[0-9]+)?'), false)
                       AND coalesce(regexp_full_match(f[10], '-?[0-9]+(\.[0-9]+)?'), false))
           THEN 'bad_number'
    END AS reason
  FROM typed
), records AS (
  SELECT topic, kafka_partition, kafka_offset, received_at, rec_type,
    to_timestamp(CAST(f[4] AS BIGINT)) AS ts,
    CAST(DATE '1970-01-01' + CAST(floor(CAST(f[4] AS BIGINT) / 86400) AS INTEGER) AS DATE)
      AS event_date,
    CASE rec_type WHEN '1' THEN f[11] ELSE f[7] END AS event_code,
    CASE rec_type WHEN '1' THEN f[7] ELSE f[8] END AS user_id,
    CASE rec_type WHEN '1' THEN f[12] WHEN '4' THEN f[10] ELSE f[11] END AS platform,
    CASE rec_type WHEN '1' THEN f[14] WHEN '4' THEN f[12] ELSE f[13] END AS product,
    CASE rec_type WHEN '4' THEN f[13] WHEN '1' THEN NULL ELSE f[14] END AS channel,
    CASE rec_type WHEN '2' THEN f[15] WHEN '4' THEN f[14] END AS version,
    CASE rec_type WHEN '2' THEN f[16] WHEN '3' THEN f[16] WHEN '4' THEN f[15] END AS nick,
    CASE rec_type WHEN '2' THEN f[17] WHEN '3' THEN f[17] WHEN '4' THEN f[16] END AS client_id,
    CASE rec_type WHEN '2' THEN f[12] WHEN '4' THEN f[11] END AS client_attr,
    CASE rec_type WHEN '4' THEN f[9] WHEN '1' THEN f[19] END AS game,
    CASE rec_type WHEN '3' THEN f[18] END AS order_id,
    CASE rec_type WHEN '3' THEN f[21] END AS prod_id,
    CASE rec_type WHEN '3' THEN CAST(f[25] AS DECIMAL(18,2)) END AS amount,
    CASE rec_type WHEN '3' THEN f[27] END AS pay_type,
    CASE rec_type WHEN '1' THEN CAST(f[8] AS DECIMAL(18,2)) END AS delta,
    CASE rec_type WHEN '1' THEN CAST(f[10] AS DECIMAL(18,2)) END AS balance,
    CASE rec_type WHEN '1' THEN f[22] END AS chip_type
  FROM classified
  WHERE reason IS NULL AND rec_type IN ('1', '2', '3', '4')
)"""

# Rows of the latest client file version.
LATEST_CLIENTS_CTE = r"""
client_split AS (
  SELECT line_no, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM client_file WHERE version = (SELECT max(version) FROM client_file)
), clients AS (
  SELECT line_no, f[1] AS client_id, f[2] AS product, f[3] AS label, f[4] AS client_attr,
         f[5] AS channel, f[6] AS version, f[7] AS nick
  FROM client_split WHERE len(f) >= 7 AND NOT starts_with(line, '#')
)"""

ENRICHED_CTE = r"""
enriched AS (
  SELECT r.topic, r.kafka_partition, r.kafka_offset, c.line_no, r.rec_type, r.ts,
         r.event_date, r.event_code, r.user_id, r.platform, r.game, r.client_id,
         c.product, c.channel, c.version, c.nick, c.client_attr, r.received_at,
         CASE WHEN r.rec_type = '2' AND r.event_code IN ('11000', '11001', '11002', '11003')
                THEN 'signin'
              WHEN r.rec_type = '2' AND r.event_code IN ('11008', '11009', '11010', '11014')
                THEN 'registration'
              ELSE 'game' END AS metric
  FROM records r JOIN clients c ON r.client_id = c.client_id
  WHERE (r.rec_type = '2' AND r.event_code IN ('11000', '11001', '11002', '11003',
                                                '11008', '11009', '11010', '11014'))
     OR (r.rec_type = '4' AND r.event_code = '14001')
)"""

# Integer product ids below 10000 (test products excluded).
REAL_PRODUCT = r"""(regexp_full_match(product, '-[0-9]+')
   OR (regexp_full_match(product, '[0-9]+')
       AND length(regexp_replace(product, '^0+([0-9])', '\1')) <= 4))"""


def cells_sql(source: str, dims: list[str], masks: list[str], carry: list[str],
              out_dims: list[str] | None = None, daily_col: str = "event_date") -> str:
    """Rows of ``source`` crossed with every mask and both periods; a
    dimension whose mask digit is 0 becomes NULL."""
    out_dims = out_dims or dims
    mask_values = ", ".join(f"('{m}')" for m in masks)
    dim_exprs = []
    for d in out_dims:
        if d in dims:
            i = dims.index(d) + 1
            dim_exprs.append(f"CASE WHEN substr(m.mask, {i}, 1) = '1' THEN s.{d} END AS {d}")
        else:
            dim_exprs.append(f"CAST(NULL AS VARCHAR) AS {d}")
    carry_sql = "".join(f", s.{c}" for c in carry)
    return (f"SELECT CASE WHEN p.daily THEN s.{daily_col} END AS event_date, m.mask, "
            + ", ".join(dim_exprs) + carry_sql
            + f" FROM {source} s CROSS JOIN (VALUES {mask_values}) m(mask)"
            + " CROSS JOIN (VALUES (true), (false)) p(daily)")


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
