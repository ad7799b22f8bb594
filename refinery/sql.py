"""DuckDB statements of what the jobs compute, over the four raw inputs registered as views
``source1``, ``source2``, ``exchange_rates`` and ``client_secured_ind``.

They state the rules independently of the Spark plans (plain SQL windows instead of the
blocked prefix sums, for example) and serve as test references. Each builder returns one
SELECT statement; the shared steps are common table expressions.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _trim(c: str) -> str:
    return f"trim({c}, {_WS})"


def _int(c: str) -> str:
    t = _trim(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]*)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


def _double(c: str) -> str:
    t = _trim(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _date(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST({t} AS DATE) END"


def _shape(c: str) -> str:
    return f"regexp_full_match({c}, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})?')"


def _repair(c: str) -> str:
    return f"CASE WHEN {_shape(c)} THEN {c} ELSE substring({c}, 1, 10) END"


def _round_cents(x: str) -> str:
    """Round a double to cents, halves away from zero, on its exact binary value."""
    a = f"abs({x})"
    e0 = f"CAST(floor(log2({a})) AS INTEGER)"
    e1 = f"({e0} - CASE WHEN pow(2.0, {e0}) > {a} THEN 1 ELSE 0 END)"
    e = f"({e1} + CASE WHEN pow(2.0, {e1} + 1) <= {a} THEN 1 ELSE 0 END)"
    shift = f"(52 - {e})"
    mant = f"CAST({a} * pow(2.0, {shift}) AS BIGINT)"
    units = f"(({mant} * 100 + (CAST(1 AS BIGINT) << ({shift} - 1))) // (CAST(1 AS BIGINT) << {shift}))"
    rounded = f"(CAST({units} AS DOUBLE) / 100.0)"
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN {a} = 0 THEN {x} WHEN {a} >= pow(2.0, 52) THEN {x} "
        f"WHEN {a} < pow(2.0, -10) THEN {x} * 0.0 "
        f"WHEN {x} < 0 THEN -{rounded} ELSE {rounded} END"
    )


CONFORMED_A = f"""
SELECT 'a' AS _src, row_id AS _rid, DataSource AS SourceSystem, ClientGroup,
  {_int('ClientNumber')} AS ClientNumber, {_double('ClientAmount')} AS OriginalAmount,
  Currency AS OriginalCurrency, {_int('NumberOfEmployees')} AS NumberOfEmployees,
  {_date(_repair('ClientSince'))} AS OnboardingDate, '' AS LoanCheck, Location AS Country,
  substring(EligibleForDiscount, 1, 1) AS DiscountCheck, {_date('SnapshotDate')} AS SnapshotDate
FROM source1"""

CONFORMED_B = f"""
SELECT 'b' AS _src, CAST(NULL AS VARCHAR) AS _rid, SourceSystem, ClientGroup,
  {_int('ClientNumber')} AS ClientNumber, {_double('ClientAmount')} AS OriginalAmount,
  Currency AS OriginalCurrency, {_int('NumberOfEmployees')} AS NumberOfEmployees,
  {_date(_repair('ClientSince'))} AS OnboardingDate, substring(HasLoan, 1, 1) AS LoanCheck,
  '' AS Country, '' AS DiscountCheck, {_date('SnapshotDate')} AS SnapshotDate
FROM source2"""

CONFORMED_COLUMNS = (
    "SourceSystem, ClientGroup, ClientNumber, OriginalAmount, OriginalCurrency, NumberOfEmployees, "
    "OnboardingDate, LoanCheck, Country, DiscountCheck, SnapshotDate"
)

# Shared steps: conformed rows of both feeds, their rate join, conversion and enrichment.
STEPS = f"""
conformed AS ({CONFORMED_A}
  UNION ALL {CONFORMED_B}),
rated AS (
  SELECT c.*, r.ExchangeRate, r.row_id AS _rate_id, r.row_id IS NOT NULL AS _matched
  FROM conformed c LEFT JOIN exchange_rates r
    ON c.OriginalCurrency = r.Currency AND c.SnapshotDate = r.SnapshotDate),
converted AS (
  SELECT *, CASE WHEN ExchangeRate IS NOT NULL THEN {_round_cents('OriginalAmount * ExchangeRate')}
                 ELSE OriginalAmount END AS AmountEUR
  FROM rated),
flags AS (SELECT DISTINCT ClientNumber AS _fc, ClientSecuredInd FROM client_secured_ind WHERE ClientNumber IS NOT NULL),
enriched AS (
  SELECT v.*, CASE WHEN f.ClientSecuredInd = 'Y' THEN TRUE WHEN f.ClientSecuredInd = 'N' THEN FALSE END AS ClientSecuredIND,
    CASE WHEN v.NumberOfEmployees < 100 THEN 'S' WHEN v.NumberOfEmployees < 1000 THEN 'M' ELSE 'L' END AS EnterprizeSize
  FROM converted v LEFT JOIN flags f ON v.ClientNumber = f._fc),
ranked AS (
  SELECT *,
    sum(AmountEUR) OVER (PARTITION BY ClientGroup, ClientSecuredIND ORDER BY ClientNumber ASC NULLS FIRST
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
    row_number() OVER (PARTITION BY ClientGroup, ClientSecuredIND, ClientNumber ORDER BY _src, _rid, _rate_id) AS _tie_pos
  FROM enriched),
prefixed AS (
  SELECT *,
    sum(AmountEUR) OVER (PARTITION BY ClientGroup, ClientSecuredIND ORDER BY ClientNumber ASC NULLS FIRST
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      - coalesce(sum(AmountEUR) OVER (PARTITION BY ClientGroup, ClientSecuredIND, ClientNumber), 0) AS _before_raw,
    count(AmountEUR) OVER (PARTITION BY ClientGroup, ClientSecuredIND ORDER BY ClientNumber ASC NULLS FIRST
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      - count(AmountEUR) OVER (PARTITION BY ClientGroup, ClientSecuredIND, ClientNumber) AS _before_cnt
  FROM ranked),
silver AS (
  SELECT *,
    CASE WHEN ClientSecuredIND IS NOT TRUE THEN 0.0
         WHEN running_total IS NULL THEN 0.0
         WHEN running_total <= 500000 THEN AmountEUR
         WHEN _tie_pos = 1 THEN greatest(500000 - CASE WHEN _before_cnt > 0 THEN _before_raw ELSE 0 END, 0)
         ELSE 0.0 END AS SecuredAmount
  FROM prefixed)"""


def with_steps(select: str) -> str:
    return f"WITH {STEPS}\n{select}"


def _last_known(c: str) -> str:
    """Per client, the value of a column that its latest snapshot with a known value has most often."""
    counts = f"SELECT ClientNumber, {c} AS v, SnapshotDate AS d, count(*) AS n FROM conformed WHERE CAST({c} AS VARCHAR) <> '' GROUP BY ALL"
    latest = f"SELECT * FROM ({counts}) QUALIFY rank() OVER (PARTITION BY ClientNumber ORDER BY d DESC NULLS LAST) = 1"
    return f"SELECT ClientNumber, first(v ORDER BY n DESC, v) AS v, count(*) > 1 AS several FROM ({latest}) GROUP BY ClientNumber"


_MASTER = ("ClientGroup", "Country", "NumberOfEmployees", "OnboardingDate")

# One statement per query whose result is fixed, keyed by the query it describes.
STATEMENTS = {
    "conform_feed_a": f"SELECT {CONFORMED_COLUMNS} FROM ({CONFORMED_A})",
    "conform_feed_b": f"SELECT {CONFORMED_COLUMNS} FROM ({CONFORMED_B})",
    "union_feeds": with_steps(f"SELECT {CONFORMED_COLUMNS} FROM conformed"),
    "feed_typed_cast": with_steps("SELECT ClientNumber, OriginalAmount, NumberOfEmployees, OnboardingDate, SnapshotDate FROM conformed"),
    "date_shape_flag": f"SELECT ClientSince, {_shape('ClientSince')} AS is_valid_ClientSince FROM source1 "
    f"UNION ALL SELECT ClientSince, {_shape('ClientSince')} FROM source2",
    "date_repair": f"SELECT ClientSince AS original, {_repair('ClientSince')} AS ClientSince FROM source1 "
    f"UNION ALL SELECT ClientSince, {_repair('ClientSince')} FROM source2",
    "initial_code": "SELECT row_id, substring(EligibleForDiscount, 1, 1) AS DiscountCheck FROM source1",
    "decode_flag": "SELECT ClientNumber, CASE WHEN ClientSecuredInd = 'Y' THEN TRUE WHEN ClientSecuredInd = 'N' THEN FALSE END "
    "AS ClientSecuredIND FROM client_secured_ind",
    "size_band": with_steps(
        "SELECT NumberOfEmployees, CASE WHEN NumberOfEmployees < 100 THEN 'S' WHEN NumberOfEmployees < 1000 THEN 'M' "
        "ELSE 'L' END AS EnterprizeSize FROM conformed"
    ),
    "dated_rate_join": with_steps(f"SELECT {CONFORMED_COLUMNS}, ExchangeRate FROM rated"),
    "currency_convert": with_steps(f"SELECT {CONFORMED_COLUMNS}, AmountEUR FROM converted"),
    "flag_lookup": with_steps(
        f"SELECT {', '.join('c.' + x.strip() for x in CONFORMED_COLUMNS.split(','))}, "
        "CASE WHEN f.ClientSecuredInd = 'Y' THEN TRUE WHEN f.ClientSecuredInd = 'N' THEN FALSE END AS ClientSecuredIND "
        "FROM conformed c LEFT JOIN flags f ON c.ClientNumber = f._fc"
    ),
    "running_total": with_steps(
        "SELECT ClientGroup, ClientSecuredIND, ClientNumber, AmountEUR, running_total, "
        "CASE WHEN ClientSecuredIND THEN 500000 - running_total END AS headroom FROM ranked"
    ),
    "secured_by_client": with_steps(
        "SELECT ClientGroup, ClientNumber, count(*) AS rows, count(*) FILTER (WHERE ClientSecuredIND) AS secured_rows, "
        "sum(SecuredAmount) AS secured_amount FROM silver GROUP BY ALL"
    ),
    "allocation_check": with_steps(
        "SELECT ClientGroup, secured_rows, secured_total, allocated, has_negative, "
        "CASE WHEN has_negative THEN NULL WHEN secured_total IS NULL THEN allocated IS NULL OR allocated = 0 "
        "ELSE coalesce(abs(allocated - least(500000, secured_total)) <= 0.01, FALSE) END AS holds FROM ("
        "SELECT ClientGroup, count(*) AS secured_rows, sum(AmountEUR) AS secured_total, sum(SecuredAmount) AS allocated, "
        "coalesce(bool_or(AmountEUR < 0), FALSE) AS has_negative FROM silver WHERE ClientSecuredIND GROUP BY ClientGroup)"
    ),
    "report_client_secured_amount": with_steps("SELECT SecuredAmount FROM silver WHERE ClientNumber = 6991"),
    "report_size_m_count": with_steps("SELECT count(*) AS NumberMSizedEnterprizes FROM enriched WHERE EnterprizeSize = 'M'"),
    "report_source_eur_total": with_steps(
        "SELECT sum(AmountEUR) AS TotalSumAmountEURSource2 FROM enriched WHERE SourceSystem = 'Source2'"
    ),
    "report_unsecured_total": with_steps(
        "SELECT sum(OriginalAmount) AS TotalSumOriginalAmountClientSecuredFalse FROM enriched WHERE ClientSecuredIND = FALSE"
    ),
    "size_band_counts": with_steps(
        "SELECT SourceSystem, EnterprizeSize, count(*) AS rows, sum(AmountEUR) AS eur_total FROM enriched GROUP BY ALL"
    ),
    "eur_total_by_source": with_steps(
        "SELECT SourceSystem, count(*) AS rows, sum(AmountEUR) AS eur_total, sum(OriginalAmount) AS original_total "
        "FROM enriched GROUP BY ALL"
    ),
    "original_total_by_flag": with_steps(
        "SELECT ClientSecuredIND, count(*) AS rows, sum(OriginalAmount) AS original_total, sum(AmountEUR) AS eur_total "
        "FROM enriched GROUP BY ALL"
    ),
    "group_exposure_summary": with_steps(
        "SELECT ClientGroup, count(DISTINCT ClientNumber) AS clients, count(*) AS rows, sum(AmountEUR) AS eur_total, "
        "sum(AmountEUR) FILTER (WHERE ClientSecuredIND) AS secured_eur, sum(SecuredAmount) AS allocated "
        "FROM silver GROUP BY ALL"
    ),
    "capped_groups": with_steps(
        "SELECT ClientGroup, count(DISTINCT ClientNumber) AS secured_clients, sum(AmountEUR) AS secured_eur, "
        "sum(AmountEUR) - 500000 AS excess FROM enriched WHERE ClientSecuredIND GROUP BY ALL HAVING sum(AmountEUR) > 500000"
    ),
    "snapshot_exposure_totals": with_steps(
        "SELECT SnapshotDate, SourceSystem, count(*) AS rows, count(DISTINCT ClientNumber) AS clients, "
        "sum(AmountEUR) AS eur_total, sum(AmountEUR) FILTER (WHERE ClientSecuredIND) AS secured_eur FROM enriched GROUP BY ALL"
    ),
    "client_snapshot_changes": with_steps(
        "SELECT *, amount_eur - previous_amount_eur AS change FROM ("
        "SELECT *, lag(SnapshotDate) OVER w AS previous_snapshot, lag(amount_eur) OVER w AS previous_amount_eur FROM ("
        "SELECT SourceSystem, ClientNumber, SnapshotDate, count(*) AS rows, sum(AmountEUR) AS amount_eur FROM converted "
        "WHERE ClientNumber IS NOT NULL AND SnapshotDate IS NOT NULL GROUP BY ALL) "
        "WINDOW w AS (PARTITION BY SourceSystem, ClientNumber ORDER BY SnapshotDate))"
    ),
    "latest_client_snapshot": with_steps(
        "SELECT SourceSystem, ClientNumber, SnapshotDate AS latest_snapshot, count(*) AS rows, "
        "sum(OriginalAmount) AS original_total, "
        "coalesce(list_sort(list_distinct(list(OriginalCurrency) FILTER (WHERE OriginalCurrency IS NOT NULL))), []) AS currencies "
        "FROM conformed c WHERE ClientNumber IS NOT NULL AND SnapshotDate IS NOT NULL AND SnapshotDate = ("
        "SELECT max(SnapshotDate) FROM conformed d WHERE d.ClientNumber = c.ClientNumber AND d.SourceSystem IS NOT DISTINCT FROM c.SourceSystem) "
        "GROUP BY ALL"
    ),
    "clients_in_both_feeds": with_steps(
        "SELECT ClientNumber, count(*) FILTER (WHERE _src = 'a') AS feed_a_rows, count(*) FILTER (WHERE _src = 'b') AS feed_b_rows, "
        "(SELECT count(*) FROM (SELECT SnapshotDate FROM conformed x WHERE x._src = 'a' AND x.ClientNumber = c.ClientNumber "
        "AND SnapshotDate IS NOT NULL INTERSECT SELECT SnapshotDate FROM conformed y WHERE y._src = 'b' AND y.ClientNumber = c.ClientNumber)) "
        "AS common_snapshots FROM conformed c WHERE ClientNumber IS NOT NULL GROUP BY ClientNumber "
        "HAVING count(*) FILTER (WHERE _src = 'a') > 0 AND count(*) FILTER (WHERE _src = 'b') > 0"
    ),
    "group_client_counts": with_steps(
        "SELECT ClientGroup, count(*) AS rows, count(DISTINCT ClientNumber) AS clients, count(DISTINCT SnapshotDate) AS snapshots "
        "FROM conformed GROUP BY ALL"
    ),
    "top_groups_by_eur": with_steps(
        "SELECT ClientGroup, eur_total, CAST(rank AS INTEGER) AS rank FROM ("
        "SELECT ClientGroup, eur_total, rank() OVER (ORDER BY eur_total DESC) AS rank FROM ("
        "SELECT ClientGroup, sum(AmountEUR) AS eur_total FROM converted GROUP BY ALL) WHERE eur_total IS NOT NULL) WHERE rank <= 10"
    ),
    "top_clients_per_group": with_steps(
        "SELECT ClientGroup, ClientNumber, eur_total, CAST(rank AS INTEGER) AS rank FROM ("
        "SELECT *, rank() OVER (PARTITION BY ClientGroup ORDER BY eur_total DESC) AS rank FROM ("
        "SELECT ClientGroup, ClientNumber, sum(AmountEUR) AS eur_total FROM converted WHERE ClientNumber IS NOT NULL GROUP BY ALL) "
        "WHERE eur_total IS NOT NULL) WHERE rank <= 3"
    ),
    "onboarding_cohorts": with_steps(
        "SELECT CAST(year(OnboardingDate) AS INTEGER) AS onboarding_year, SourceSystem, count(DISTINCT ClientNumber) AS clients, "
        "count(*) AS rows, sum(OriginalAmount) AS original_total FROM conformed GROUP BY ALL"
    ),
    "country_exposure": with_steps(
        "SELECT Country, count(*) AS rows, count(DISTINCT ClientNumber) AS clients, sum(AmountEUR) AS eur_total "
        "FROM converted WHERE _src = 'a' GROUP BY ALL"
    ),
    "loan_discount_mix": with_steps("SELECT SourceSystem, LoanCheck, DiscountCheck, count(*) AS rows FROM conformed GROUP BY ALL"),
    "unconverted_amounts": with_steps(
        "SELECT OriginalCurrency, SnapshotDate, count(*) AS rows, sum(OriginalAmount) AS original_total FROM rated "
        "WHERE OriginalCurrency IS DISTINCT FROM 'EUR' AND ExchangeRate IS NULL GROUP BY ALL"
    ),
    "group_headroom_by_snapshot": with_steps(
        "SELECT ClientGroup, SnapshotDate, count(*) FILTER (WHERE ClientSecuredIND) AS secured_rows, "
        "coalesce(sum(AmountEUR) FILTER (WHERE ClientSecuredIND), 0) AS secured_eur, "
        "500000 - coalesce(sum(AmountEUR) FILTER (WHERE ClientSecuredIND), 0) AS headroom FROM enriched GROUP BY ALL"
    ),
    "client_flag_conflicts_in_silver": with_steps(
        "SELECT SourceSystem, ClientGroup, c.ClientNumber, SnapshotDate, OriginalAmount, OriginalCurrency, AmountEUR, n AS silver_rows, "
        "AmountEUR * (n - 1) AS extra_eur FROM converted c JOIN (SELECT ClientNumber, count(*) AS n "
        "FROM (SELECT DISTINCT * FROM client_secured_ind) GROUP BY ClientNumber "
        "HAVING bool_or(ClientSecuredInd = 'Y') AND bool_or(ClientSecuredInd = 'N')) f ON c.ClientNumber = f.ClientNumber"
    ),
    "rate_gap_fill_preview": with_steps(
        "SELECT OriginalCurrency, SnapshotDate, day AS rate_date, rate AS carried_rate, count(*) AS rows, sum(OriginalAmount) AS passed_eur, "
        "sum(filled) AS filled_eur, sum(filled) - sum(OriginalAmount) AS difference FROM ("
        f"SELECT c.*, r.day, r.rate, {_round_cents('(c.OriginalAmount * r.rate)')} AS filled FROM conformed c ASOF JOIN ("
        "SELECT Currency, SnapshotDate AS day, min(ExchangeRate) AS rate FROM exchange_rates WHERE ExchangeRate IS NOT NULL GROUP BY ALL) r "
        "ON c.OriginalCurrency = r.Currency AND c.SnapshotDate >= r.day) WHERE day < SnapshotDate AND OriginalCurrency <> 'EUR' GROUP BY ALL"
    ),
    "exposure_movement": with_steps(
        "SELECT s.SourceSystem, s.SnapshotDate, s.previous_snapshot, coalesce(sum(p.eur), 0) AS opening_eur, "
        "count(*) FILTER (WHERE p.eur IS NULL) AS entered_clients, coalesce(sum(n.eur) FILTER (WHERE p.eur IS NULL), 0) AS entered_eur, "
        "count(*) FILTER (WHERE n.eur IS NULL) AS left_clients, coalesce(sum(p.eur) FILTER (WHERE n.eur IS NULL), 0) AS left_eur, "
        "coalesce(sum(n.eur - p.eur), 0) AS changed_eur, coalesce(sum(n.eur), 0) AS closing_eur FROM "
        "(SELECT *, lag(SnapshotDate) OVER (PARTITION BY SourceSystem ORDER BY SnapshotDate) AS previous_snapshot "
        "FROM (SELECT DISTINCT SourceSystem, SnapshotDate FROM per_client)) s "
        "JOIN (SELECT DISTINCT SourceSystem, ClientNumber FROM per_client) c ON s.SourceSystem IS NOT DISTINCT FROM c.SourceSystem "
        "LEFT JOIN per_client n ON n.SourceSystem IS NOT DISTINCT FROM s.SourceSystem AND n.ClientNumber = c.ClientNumber AND n.SnapshotDate = s.SnapshotDate "
        "LEFT JOIN per_client p ON p.SourceSystem IS NOT DISTINCT FROM s.SourceSystem AND p.ClientNumber = c.ClientNumber AND p.SnapshotDate = s.previous_snapshot "
        "WHERE n.eur IS NOT NULL OR p.eur IS NOT NULL GROUP BY ALL".replace(
            "per_client",
            "(SELECT SourceSystem, ClientNumber, SnapshotDate, coalesce(sum(AmountEUR), 0) AS eur FROM converted "
            "WHERE ClientNumber IS NOT NULL AND SnapshotDate IS NOT NULL GROUP BY ALL)",
        )
    ),
    "bronze_silver_reconciliation": with_steps(
        "SELECT b.*EXCLUDE (bronze_total), s.silver_rows, b.bronze_total, s.silver_total, s.silver_total - b.bronze_total AS extra_amount FROM "
        "(SELECT SourceSystem, OriginalCurrency, SnapshotDate, count(*) AS bronze_rows, sum(OriginalAmount) AS bronze_total FROM conformed GROUP BY ALL) b "
        "JOIN (SELECT SourceSystem, OriginalCurrency, SnapshotDate, count(*) AS silver_rows, sum(OriginalAmount) AS silver_total FROM enriched GROUP BY ALL) s "
        "ON b.SourceSystem IS NOT DISTINCT FROM s.SourceSystem AND b.OriginalCurrency IS NOT DISTINCT FROM s.OriginalCurrency "
        "AND b.SnapshotDate IS NOT DISTINCT FROM s.SnapshotDate"
    ),
    "client_master": with_steps(
        f"SELECT c.ClientNumber, {', '.join(f'{c}_.v AS {c}' for c in _MASTER)}, "
        f"[x FOR x IN [{', '.join(f"CASE WHEN {c}_.several THEN '{c}' END" for c in _MASTER)}] IF x IS NOT NULL] AS contested, "
        "sources, first_snapshot, last_snapshot FROM (SELECT ClientNumber, coalesce(list_sort(list(DISTINCT SourceSystem) FILTER (WHERE SourceSystem IS NOT NULL)), []) AS sources, "
        "min(SnapshotDate) AS first_snapshot, max(SnapshotDate) AS last_snapshot FROM conformed WHERE ClientNumber IS NOT NULL GROUP BY ClientNumber) c "
        + " ".join(f"LEFT JOIN ({_last_known(c)}) {c}_ ON {c}_.ClientNumber = c.ClientNumber" for c in _MASTER)
    ),
    "secured_flag_changes": with_steps(
        "SELECT e.ClientNumber, e.ValidFrom AS changed_on, old_flag, flag AS new_flag, "
        "EXISTS (SELECT 1 FROM client_secured_history h WHERE h.ClientNumber = e.ClientNumber AND h.change_id < e.change_id AND h.ValidFrom > e.ValidFrom) AS recorded_late, "
        "s.SnapshotDate AS snapshot, s.eur AS exposure_eur FROM (SELECT *, lag(flag) OVER w AS old_flag, row_number() OVER w AS place FROM ("
        "SELECT *, CASE ClientSecuredInd WHEN 'Y' THEN TRUE WHEN 'N' THEN FALSE END AS flag FROM client_secured_history WHERE ClientNumber IS NOT NULL AND ValidFrom IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY ClientNumber, ValidFrom ORDER BY change_id DESC) = 1) WINDOW w AS (PARTITION BY ClientNumber ORDER BY ValidFrom)) e "
        "ASOF LEFT JOIN (SELECT ClientNumber, SnapshotDate, sum(AmountEUR) AS eur FROM converted WHERE ClientNumber IS NOT NULL AND SnapshotDate IS NOT NULL GROUP BY ALL) s "
        "ON s.ClientNumber = e.ClientNumber AND e.ValidFrom <= s.SnapshotDate WHERE place > 1 AND flag IS DISTINCT FROM old_flag"
    ),
    "rate_key_duplicates": "SELECT Currency, SnapshotDate, count(*) AS copies, count(DISTINCT ExchangeRate) AS distinct_rates, "
    "count(DISTINCT ExchangeRate) > 1 AS conflicting FROM exchange_rates GROUP BY ALL HAVING count(*) >= 2",
    "conflicting_secured_flags": "SELECT ClientNumber, count(*) FILTER (WHERE ClientSecuredInd = 'Y') AS yes_rows, "
    "count(*) FILTER (WHERE ClientSecuredInd = 'N') AS no_rows, "
    "count(*) FILTER (WHERE ClientSecuredInd IS NULL OR ClientSecuredInd NOT IN ('Y', 'N')) AS other_rows "
    "FROM client_secured_ind WHERE ClientNumber IS NOT NULL GROUP BY ClientNumber "
    "HAVING count(*) FILTER (WHERE ClientSecuredInd = 'Y') > 0 AND count(*) FILTER (WHERE ClientSecuredInd = 'N') > 0",
    "unmatched_clients": with_steps(
        "SELECT ClientNumber, count(*) FILTER (WHERE _src = 'a') AS feed_a_rows, count(*) FILTER (WHERE _src = 'b') AS feed_b_rows "
        "FROM conformed WHERE ClientNumber IS NOT NULL AND ClientNumber NOT IN "
        "(SELECT ClientNumber FROM client_secured_ind WHERE ClientNumber IS NOT NULL) GROUP BY ClientNumber"
    ),
    "orphan_flags": with_steps(
        "SELECT ClientNumber, count(*) AS flag_rows FROM client_secured_ind WHERE ClientNumber IS NOT NULL AND ClientNumber NOT IN "
        "(SELECT ClientNumber FROM conformed WHERE ClientNumber IS NOT NULL) GROUP BY ClientNumber"
    ),
    "feed_b_repeats": "SELECT *, count(*) AS copies FROM source2 GROUP BY ALL HAVING count(*) >= 2",
    "bronze_feed_a": "SELECT * FROM source1",
    "bronze_feed_b": "SELECT * FROM source2",
    "bronze_exchange_rates": "SELECT * FROM exchange_rates",
    "bronze_client_secured": "SELECT DISTINCT * FROM client_secured_ind",
    "bronze_load": "SELECT 'Source1' AS \"table\", count(*) AS rows FROM source1 UNION ALL SELECT 'Source2', count(*) FROM source2 "
    "UNION ALL SELECT 'Exchange_Rates', count(*) FROM exchange_rates "
    "UNION ALL SELECT 'Client_Secured_Ind', count(*) FROM (SELECT DISTINCT * FROM client_secured_ind)",
    "silver_stage_counts": with_steps(
        "SELECT 'feed_a' AS stage, count(*) AS rows FROM source1 UNION ALL SELECT 'feed_b', count(*) FROM source2 "
        "UNION ALL SELECT 'union', count(*) FROM conformed UNION ALL SELECT 'after_rates', count(*) FROM converted "
        "UNION ALL SELECT 'after_flags', count(*) FROM enriched UNION ALL SELECT 'after_bands', count(*) FROM enriched"
    ),
}
