"""Reference SQL (DuckDB dialect) stating what several record jobs return.

Each constant is a complete query over the landing tables registered as views
under their own names. They take the flat route (JSON path functions over the
raw text) where the jobs take the nested route (parse, walk, join), so the two
share no logic; the test suite compares them row for row.
"""


def _iso(expr: str) -> str:
    """ISO 8601 text to an instant: offset applied, no offset read as UTC, minutes without seconds accepted."""
    s = f"regexp_replace(trim({expr}), '([T ][0-9]{{2}}:[0-9]{{2}})($|[Zz+-])', '\\1:00\\2')"
    return (
        f"CASE WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}') THEN "
        f"try_cast(CASE WHEN regexp_matches({s}, '(Z|z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$') THEN {s} ELSE {s} || 'Z' END AS TIMESTAMPTZ) END"
    )


def _js(doc: str, path: str) -> str:
    return f"json_extract_string({doc}, '{path}')"


_USABLE_STATUS = "CASE WHEN json_valid(status_json) THEN ltrim(status_json) LIKE '{%' ELSE false END"

EHR_STATUS_CTE = f"""
status_rows AS (
  SELECT DISTINCT ehr_id, recorded_at,
    regexp_replace({_js('status_json', '$.subject.external_ref.id.value')}, '^\\s+|\\s+$', '', 'g') AS subject_id,
    {_js('status_json', '$.subject.external_ref.namespace')} AS subject_namespace,
    coalesce(try_cast(json_extract(status_json, '$.is_queryable') AS BOOLEAN), true) AS is_queryable,
    coalesce(try_cast(json_extract(status_json, '$.is_modifiable') AS BOOLEAN), true) AS is_modifiable
  FROM (SELECT * FROM ehr_status_feed WHERE {_USABLE_STATUS})
),
ehr AS (
  SELECT ehr_id, subject_id, subject_namespace, is_queryable, is_modifiable, recorded_at,
         min(recorded_at) OVER (PARTITION BY ehr_id) AS first_recorded_at,
         count(DISTINCT recorded_at) OVER (PARTITION BY ehr_id) AS status_versions,
         row_number() OVER (PARTITION BY ehr_id ORDER BY recorded_at DESC) AS rn
  FROM status_rows
)"""

INGEST_EHR_STATUS_SQL = f"""
WITH {EHR_STATUS_CTE}
SELECT ehr_id, subject_id, subject_namespace, is_queryable, is_modifiable, recorded_at, first_recorded_at, status_versions
FROM ehr WHERE rn = 1
"""

_PARSE_OK = (
    "CASE WHEN json_valid(body) AND ltrim(body) LIKE '{%' THEN coalesce(json_extract_string(body, '$._type') = 'COMPOSITION', false) "
    "ELSE false END"
)
_LOCAL_UID = (
    "(substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) "
    "|| '::local::1')"
)

OUTCOME_CTE = f"""
subs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY received_at) AS copy_no FROM composition_feed
  ) WHERE copy_no = 1
),
heads AS (
  SELECT submission_id, ehr_id, template_id, uid, received_at, body, {_PARSE_OK} AS parse_ok,
         sha256('local-submission' || chr(31) || CAST(submission_id AS VARCHAR)) AS h
  FROM subs
),
heads2 AS (
  SELECT *, CASE WHEN parse_ok THEN json_extract_string(body, '$.archetype_details.template_id.value') END AS body_template_id
  FROM heads
),
known_ehrs AS (SELECT DISTINCT ehr_id FROM ehr_status_feed WHERE {_USABLE_STATUS}),
known_templates AS (SELECT DISTINCT template_id FROM template_docs),
firsts AS (
  SELECT heads2.*,
    CASE WHEN NOT parse_ok THEN 'malformed'
         WHEN ehr_id NOT IN (SELECT ehr_id FROM known_ehrs) THEN 'unknown_ehr'
         WHEN template_id NOT IN (SELECT template_id FROM known_templates) THEN 'unknown_template'
         WHEN body_template_id IS DISTINCT FROM template_id THEN 'template_mismatch' END AS first_outcome
  FROM heads2
),
contenders AS (
  SELECT submission_id, row_number() OVER (PARTITION BY uid ORDER BY received_at, submission_id) AS uid_rank
  FROM firsts WHERE first_outcome IS NULL AND uid IS NOT NULL
),
outcomes AS (
  SELECT f.submission_id,
    coalesce(f.first_outcome, CASE WHEN c.uid_rank > 1 THEN 'duplicate_uid' ELSE 'accepted' END) AS outcome,
    CASE WHEN f.first_outcome IS NULL AND coalesce(c.uid_rank, 1) = 1 THEN coalesce(f.uid, {_LOCAL_UID}) END AS uid,
    f.ehr_id, f.template_id, f.received_at, f.body
  FROM firsts f LEFT JOIN contenders c USING (submission_id)
),
accepted AS (
  SELECT *, split_part(uid, '::', 1) AS object_id, try_cast(string_split(uid, '::')[-1] AS INTEGER) AS version
  FROM outcomes WHERE outcome = 'accepted'
),
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY version DESC NULLS LAST, uid DESC) AS vrank,
           count(DISTINCT version) OVER (PARTITION BY object_id) AS versions_seen
    FROM accepted
  ) WHERE vrank = 1
)"""

INGEST_COMPOSITIONS_SQL = f"""
WITH {OUTCOME_CTE}
SELECT submission_id, outcome, uid, ehr_id, template_id, received_at FROM outcomes
"""

LATEST_VERSIONS_SQL = f"""
WITH {OUTCOME_CTE}
SELECT object_id, uid, version, versions_seen, submission_id, ehr_id, template_id FROM current
"""

SPLIT_VERSION_UIDS_SQL = """
WITH u AS (SELECT DISTINCT uid, string_split(uid, '::') AS p FROM composition_feed WHERE uid IS NOT NULL)
SELECT uid,
  p[1] AS object_id,
  CASE WHEN len(p) >= 2 THEN p[2] END AS system_id,
  CASE WHEN len(p) = 3 AND regexp_matches(p[3], '^[0-9]+$') THEN try_cast(p[3] AS INTEGER) END AS version,
  coalesce(len(p) = 3 AND regexp_matches(p[3], '^[0-9]+$') AND try_cast(p[3] AS INTEGER) IS NOT NULL, false) AS valid
FROM u
"""

_BP = "openEHR-EHR-OBSERVATION.blood_pressure.v2"

BP_EVENTS_CTE = f"""
entries AS (
  SELECT uid, ehr_id, body, ci, json_extract(body, '$.content[' || ci || ']') AS entry
  FROM (SELECT uid, ehr_id, body, unnest(range(CAST(coalesce(json_array_length(body, '$.content'), 0) AS BIGINT))) AS ci FROM current)
),
bp_entries AS (
  SELECT * FROM entries
  WHERE json_extract_string(entry, '$.archetype_node_id') = '{_BP}'
    AND json_extract_string(entry, '$.data.archetype_node_id') = 'at0001'
),
events AS (
  SELECT uid, ehr_id, body, ci, ei, json_extract(entry, '$.data.events[' || ei || ']') AS ev
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(entry, '$.data.events'), 0) AS BIGINT))) AS ei FROM bp_entries)
),
bp_events AS (
  SELECT uid, ehr_id, body, '/content[' || ci || ']/data/events[' || ei || ']' AS event_path, ev,
         {_iso(_js('ev', '$.time.value'))} AS event_time
  FROM events WHERE json_extract_string(ev, '$.archetype_node_id') = 'at0002'
),
data_items AS (
  SELECT uid, event_path, json_extract(ev, '$.data.items[' || ii || ']') AS item
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(ev, '$.data.items'), 0) AS BIGINT))) AS ii FROM bp_events
        WHERE json_extract_string(ev, '$.data.archetype_node_id') = 'at0003')
),
state_items AS (
  SELECT uid, event_path, json_extract(ev, '$.state.items[' || si || ']') AS item
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(ev, '$.state.items'), 0) AS BIGINT))) AS si FROM bp_events
        WHERE json_extract_string(ev, '$.state.archetype_node_id') = 'at0007')
),
item_values AS (
  SELECT uid, event_path, 'data' AS part, json_extract_string(item, '$.archetype_node_id') AS node_id,
         CASE WHEN json_type(item, '$.value.magnitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(item, '$.value.magnitude') AS DOUBLE) END AS magnitude,
         CASE WHEN json_type(item, '$.value.value') = 'VARCHAR' THEN json_extract_string(item, '$.value.value') END AS text,
         json_extract_string(item, '$.value.defining_code.code_string') AS code
  FROM data_items WHERE json_type(item, '$.value') = 'OBJECT'
  UNION ALL
  SELECT uid, event_path, 'state', json_extract_string(item, '$.archetype_node_id'), NULL, NULL,
         json_extract_string(item, '$.value.defining_code.code_string')
  FROM state_items WHERE json_type(item, '$.value') = 'OBJECT'
),
bp_pivot AS (
  SELECT e.uid, e.ehr_id, e.event_path, e.event_time,
    max(CASE WHEN part = 'data' AND node_id = 'at0004' THEN magnitude END) AS systolic,
    max(CASE WHEN part = 'data' AND node_id = 'at0005' THEN magnitude END) AS diastolic,
    max(CASE WHEN part = 'data' AND node_id = 'at1006' THEN magnitude END) AS mean_pressure,
    max(CASE WHEN part = 'data' AND node_id = 'at1007' THEN magnitude END) AS pulse_pressure,
    max(CASE WHEN part = 'state' AND node_id = 'at0008' THEN code END) AS position_code,
    max(CASE WHEN part = 'data' AND node_id = 'at0033' THEN text END) AS comment
  FROM bp_events e LEFT JOIN item_values v ON v.uid = e.uid AND v.event_path = e.event_path
  GROUP BY e.uid, e.ehr_id, e.event_path, e.event_time
)"""

PIVOT_OBSERVATIONS_SQL = f"""
WITH {OUTCOME_CTE}, {BP_EVENTS_CTE}
SELECT uid, ehr_id, event_path, event_time, systolic, diastolic, mean_pressure, pulse_pressure, position_code, comment FROM bp_pivot
"""

HEADER_CTE = f"""
header AS (
  SELECT uid, ehr_id, template_id,
    {_iso(_js('body', '$.context.start_time.value'))} AS start_time,
    {_js('body', '$.context.health_care_facility.external_ref.id.value')} AS facility_id,
    {_js('body', '$.context.health_care_facility.name')} AS facility_name,
    {_js('body', '$.territory.code_string')} AS territory
  FROM current
)"""

HIGH_SYSTOLIC_BY_FACILITY_SQL = f"""
WITH {OUTCOME_CTE}, {BP_EVENTS_CTE}, {HEADER_CTE},
counts AS (
  SELECT h.facility_id, count(DISTINCT p.ehr_id) AS n
  FROM bp_pivot p JOIN header h USING (uid) WHERE p.systolic >= 160 GROUP BY h.facility_id
),
names AS (
  SELECT facility_id, arg_max(facility_name, (start_time IS NOT NULL, start_time, uid)) AS facility_name
  FROM header WHERE facility_id IS NOT NULL GROUP BY facility_id
)
SELECT c.facility_id, n.facility_name, CASE WHEN c.n >= 30 THEN c.n END AS patients, c.n < 30 AS masked
FROM counts c LEFT JOIN names n USING (facility_id) WHERE c.n > 0
"""

EHR_CONTAINS_SQL = f"""
WITH {EHR_STATUS_CTE}, {OUTCOME_CTE}, {HEADER_CTE}
SELECT h.ehr_id, h.uid, e.subject_id, h.template_id, h.start_time
FROM header h JOIN (SELECT * FROM ehr WHERE rn = 1) e USING (ehr_id)
"""

COUNT_COMPOSITIONS_SQL = f"""
WITH {EHR_STATUS_CTE}, {OUTCOME_CTE},
catalogue AS (SELECT DISTINCT template_id FROM template_docs),
contained AS (SELECT c.template_id FROM current c JOIN (SELECT * FROM ehr WHERE rn = 1) e USING (ehr_id))
SELECT t.template_id, count(c.template_id) AS compositions
FROM catalogue t LEFT JOIN contained c USING (template_id) GROUP BY t.template_id
"""

COUNT_EHRS_SQL = f"""
WITH {EHR_STATUS_CTE}, {OUTCOME_CTE}
SELECT
  (SELECT count(*) FROM ehr WHERE rn = 1) AS ehrs,
  (SELECT count(*) FROM ehr WHERE rn = 1 AND ehr_id IN (SELECT ehr_id FROM current)) AS ehrs_with_compositions,
  (SELECT count(*) FROM outcomes WHERE outcome = 'unknown_ehr') AS compositions_without_ehr
"""

COMPOSITIONS_OF_TEMPLATE_SQL = f"""
WITH {OUTCOME_CTE}, {HEADER_CTE}
SELECT uid, ehr_id, start_time FROM header WHERE template_id = 'vital_signs.blood_pressure.v1'
"""

ASSIGN_EXPORT_PAGES_SQL = f"""
WITH {EHR_STATUS_CTE}, {OUTCOME_CTE}, {HEADER_CTE},
rows_in_order AS (
  SELECT h.uid, row_number() OVER (ORDER BY h.start_time ASC NULLS LAST, h.uid ASC) AS position
  FROM header h JOIN (SELECT * FROM ehr WHERE rn = 1) e USING (ehr_id)
)
SELECT uid, position, (position - 1) // 5000 + 1 AS page FROM rows_in_order
"""

DUPLICATE_REPORT_SQL = """
WITH subs AS (SELECT DISTINCT submission_id, uid, body FROM composition_feed),
bodies AS (SELECT body, count(*) AS n FROM subs GROUP BY body HAVING count(*) >= 2),
uids AS (SELECT uid, count(*) AS n FROM subs WHERE uid IS NOT NULL GROUP BY uid HAVING count(*) >= 2)
SELECT 'repeated_delivery' AS kind,
       (SELECT count(*) FROM composition_feed) - (SELECT count(DISTINCT submission_id) FROM composition_feed) AS groups,
       (SELECT count(*) FROM composition_feed) - (SELECT count(DISTINCT submission_id) FROM composition_feed) AS extra
UNION ALL SELECT 'identical_body', (SELECT count(*) FROM bodies), (SELECT coalesce(sum(n - 1), 0) FROM bodies)
UNION ALL SELECT 'repeated_uid', (SELECT count(*) FROM uids), (SELECT coalesce(sum(n - 1), 0) FROM uids)
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH subs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY received_at) AS copy_no FROM composition_feed)
  WHERE copy_no = 1 AND ({_PARSE_OK})
),
t AS (SELECT received_at, {_iso(_js('body', '$.context.start_time.value'))} AS start_time FROM subs),
d AS (SELECT start_time, epoch_us(received_at) - epoch_us(start_time) AS delay FROM t WHERE start_time IS NOT NULL)
SELECT CAST(date_trunc('month', start_time AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS submissions,
       count(*) FILTER (WHERE delay > 30 * 86400000000) AS late,
       CAST(floor(max(delay) / 86400000000) AS BIGINT) AS max_delay_days
FROM d GROUP BY 1
"""

_CONCEPT_COLUMNS = [
    ("concept_id", "BIGINT"), ("concept_name", "VARCHAR"), ("domain_id", "VARCHAR"), ("vocabulary_id", "VARCHAR"),
    ("concept_class_id", "VARCHAR"), ("standard_concept", "VARCHAR"), ("concept_code", "VARCHAR"),
    ("valid_start_date", "DATE"), ("valid_end_date", "DATE"), ("invalid_reason", "VARCHAR"),
]


def _field(name: str, dtype: str) -> str:
    raw = f"nullif(fields[list_position(names, '{name}')], '')"
    if dtype == "DATE":
        return f"try_strptime({raw}, '%Y%m%d')::DATE AS {name}"
    if dtype == "BIGINT":
        return f"CASE WHEN regexp_matches(trim({raw}), '^[+-]?[0-9]+$') THEN try_cast(trim({raw}) AS BIGINT) END AS {name}"
    return f"{raw} AS {name}"


READ_CONCEPTS_SQL = f"""
WITH f AS (SELECT * FROM landing_lines WHERE path = 'vocab/CONCEPT.csv'),
h AS (SELECT list_transform(string_split(line, chr(9)), lambda x: lower(trim(x))) AS names FROM f WHERE line_no = 0 LIMIT 1),
d AS (SELECT string_split(line, chr(9)) AS fields FROM f WHERE line_no > 0 AND length(line) > 0),
parsed AS (SELECT {", ".join(_field(n, t) for n, t in _CONCEPT_COLUMNS)} FROM d, h)
SELECT * FROM parsed WHERE concept_id IS NOT NULL
"""

BP_MONTHLY_SUMMARY_SQL = f"""
WITH {OUTCOME_CTE}, {BP_EVENTS_CTE}, {HEADER_CTE}
SELECT h.facility_id, CAST(date_trunc('month', p.event_time) AS DATE) AS month,
  count(*) AS readings, count(DISTINCT p.ehr_id) AS patients,
  avg(p.systolic) AS mean_systolic, avg(p.diastolic) AS mean_diastolic
FROM bp_pivot p JOIN header h USING (uid)
WHERE p.event_time IS NOT NULL
GROUP BY 1, 2
"""

READING_GAPS_SQL = f"""
WITH {OUTCOME_CTE}, {BP_EVENTS_CTE},
timed AS (
  SELECT ehr_id, event_time,
    epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY ehr_id ORDER BY event_time) AS gap
  FROM bp_pivot WHERE event_time IS NOT NULL
)
SELECT ehr_id, count(*) AS readings, min(event_time) AS first_time, max(event_time) AS last_time,
  coalesce(max(gap), 0) / 86400000000.0 AS max_gap_days
FROM timed GROUP BY ehr_id
"""

COHORT_COUNTS_BY_YEAR_SQL = f"""
WITH {OUTCOME_CTE}, {BP_EVENTS_CTE},
per AS (
  SELECT CAST(year(event_time) AS INTEGER) AS year, count(DISTINCT ehr_id) AS n
  FROM bp_pivot WHERE systolic >= 160 AND event_time IS NOT NULL GROUP BY 1
)
SELECT year, CASE WHEN n >= 30 THEN n END AS patients, n < 30 AS masked FROM per
"""

DERIVE_PRESSURES_SQL = f"""
WITH {OUTCOME_CTE}, {BP_EVENTS_CTE}
SELECT uid, event_path, systolic - diastolic AS pulse_pressure,
  (systolic + 2 * diastolic) / 3 AS map_standard, (2 * systolic + diastolic) / 3 AS map_template,
  CASE WHEN pulse_pressure IS NOT NULL THEN pulse_pressure = systolic - diastolic END AS recorded_pulse_agrees,
  CASE WHEN mean_pressure IS NOT NULL THEN abs(mean_pressure - (systolic + 2 * diastolic) / 3) <= 0.05 END AS recorded_map_agrees
FROM bp_pivot WHERE systolic IS NOT NULL AND diastolic IS NOT NULL
"""

SELECT_EHRS_SQL = f"""
WITH {EHR_STATUS_CTE}
SELECT ehr_id, subject_id, subject_namespace, is_queryable, is_modifiable FROM ehr WHERE rn = 1
"""

MASK_SMALL_COUNTS_SQL = f"""
WITH {OUTCOME_CTE}, {BP_EVENTS_CTE}, {HEADER_CTE},
per AS (
  SELECT h.facility_id, count(DISTINCT p.ehr_id) AS n
  FROM bp_pivot p JOIN header h USING (uid) WHERE p.systolic >= 174 GROUP BY h.facility_id
)
SELECT facility_id, CASE WHEN n >= 30 THEN n END AS patients, n < 30 AS masked FROM per
"""

COHORT_SIZE_SQL = f"""
WITH {OUTCOME_CTE}, {BP_EVENTS_CTE}, {HEADER_CTE}
SELECT h.territory, count(DISTINCT p.ehr_id) AS patients
FROM bp_pivot p JOIN header h USING (uid) WHERE p.systolic >= 160 GROUP BY h.territory
"""

COHORT_CRITERION_SQL = f"""
WITH {OUTCOME_CTE}, {BP_EVENTS_CTE}
SELECT e.ehr_id, count(*) AS hits, min(e.event_time) AS first_time
FROM item_values v JOIN bp_events e USING (uid, event_path)
WHERE v.part = 'data' AND v.node_id = 'at0004' AND v.magnitude >= 160
GROUP BY e.ehr_id
"""
