"""Plain SQL statements of what the named jobs return, for checking them on small tables.

Each constant is standalone DuckDB SQL over views named agents, runs, calls, classifications
and dimension_glossary. The Spark jobs are the product; these statements are the tests'
independent second opinion. The export's missing marker appears as the two characters
backslash and N, which standard SQL string literals keep as written.
"""

from __future__ import annotations

# The cohort: one row per agent, usage flag and segment.
COHORT_CTE = """
a AS (SELECT DISTINCT agent_id, current_agent_status, agent_created_at, agent_deleted_at FROM agents),
lr AS (SELECT agent_id, max(run_started_at) AS last_run_at FROM runs WHERE agent_id IS NOT NULL GROUP BY agent_id),
flagged AS (
  SELECT a.*, lr.last_run_at,
         CAST(CASE WHEN lr.last_run_at >= a.agent_created_at + INTERVAL 7 DAY THEN 1 ELSE 0 END AS INTEGER) AS has_usage_after_7d
  FROM a LEFT JOIN lr USING (agent_id)),
cohort AS (
  SELECT agent_id, current_agent_status, agent_created_at, agent_deleted_at, has_usage_after_7d,
         CASE WHEN current_agent_status IN ('deleted', 'inactive') OR agent_deleted_at IS NOT NULL THEN 'failure'
              WHEN current_agent_status = 'active' AND has_usage_after_7d = 1 THEN 'success'
              WHEN current_agent_status = 'active' THEN 'dormant'
              ELSE 'unknown' END AS success_segment
  FROM flagged)
"""

# Runs once per run_id.
URUNS_CTE = """
uruns AS (SELECT DISTINCT ON (run_id) * FROM runs)
"""

# Tool calls once per call id, non-blank names kept as written.
UTOOLS_CTE = """
utools AS (
  SELECT agent_id, run_id, call_name FROM (SELECT DISTINCT ON (agent_tool_id) * FROM calls)
  WHERE call_type = 'tool' AND call_name IS NOT NULL AND trim(call_name, ' ') <> '')
"""

# Classified cohort: cohort agents with a classification row.
CLASSIFIED_CTE = """
classified AS (
  SELECT c.agent_id, c.success_segment, k.team_orientation, k.domain_knowledge_depth, k.operational_scope,
         k.data_flow_direction, k.autonomy_level, k.functional_archetype, k.tone_and_persona, k.execution_dataset,
         k.output_modality, k.domain_industry_vertical, k.state_persistence, k.external_integration_scope,
         k.use_case_context, k.implied_end_date
  FROM cohort c JOIN classifications k USING (agent_id))
"""

# Normalized trigger of cohort agents' runs: spaces trimmed, blank to unknown, NULL kept.
TRIGGER_COUNTS_CTE = """
tc AS (
  SELECT r.agent_id, c.success_segment,
         CASE WHEN trim(r.trigger_source, ' ') = '' THEN 'unknown' ELSE trim(r.trigger_source, ' ') END AS trigger_source,
         count(*) AS run_count
  FROM uruns r JOIN cohort c USING (agent_id)
  GROUP BY 1, 2, 3)
"""

# Primary trigger and template of agents named in classifications.
PRIMARY_CTE = """
ptrig_counts AS (
  SELECT agent_id, trigger_source AS raw, count(*) AS run_count,
         coalesce(nullif(trim(trigger_source, ' '), ''), 'unknown') AS label
  FROM uruns WHERE agent_id IN (SELECT agent_id FROM classifications) GROUP BY agent_id, trigger_source),
ptrig AS (
  SELECT agent_id, label AS trigger_source, run_count FROM (
    SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY run_count DESC, label COLLATE "C" ASC) AS rn FROM ptrig_counts)
  WHERE rn = 1),
ptmpl_counts AS (
  SELECT agent_id, template_type AS raw, count(*) AS run_count,
         coalesce(nullif(regexp_replace(template_type, '^\\s+|\\s+$', '', 'g'), ''), 'unknown') AS label
  FROM uruns WHERE agent_id IN (SELECT agent_id FROM classifications) GROUP BY agent_id, template_type),
ptmpl AS (
  SELECT agent_id, label AS template_type, run_count FROM (
    SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY run_count DESC, label COLLATE "C" ASC) AS rn FROM ptmpl_counts)
  WHERE rn = 1),
attrs AS (
  SELECT c.agent_id, c.success_segment,
         coalesce(t.trigger_source, 'unknown') AS trigger_source,
         coalesce(p.template_type, 'unknown') AS template_type
  FROM (SELECT agent_id, success_segment FROM cohort WHERE agent_id IN (SELECT agent_id FROM classifications)) c
  LEFT JOIN ptrig t USING (agent_id) LEFT JOIN ptmpl p USING (agent_id))
"""

# Tool rate per agent and tool over a population CTE named pop.
TOOL_RATES_CTE = """
tt AS (SELECT agent_id, call_name, count(*) AS total_calls FROM utools
       WHERE agent_id IN (SELECT agent_id FROM pop) GROUP BY 1, 2),
rc AS (SELECT agent_id, count(DISTINCT run_id) AS run_count FROM runs
       WHERE agent_id IN (SELECT agent_id FROM pop) GROUP BY 1),
rates AS (SELECT tt.agent_id, tt.call_name, tt.total_calls / greatest(coalesce(rc.run_count, 0), 1) AS avg_per_run
          FROM tt LEFT JOIN rc USING (agent_id)),
sizes AS (SELECT success_segment, count(*) AS n FROM pop GROUP BY 1),
sums AS (SELECT r.call_name, p.success_segment, sum(r.avg_per_run) AS s FROM rates r JOIN pop p USING (agent_id) GROUP BY 1, 2),
tools AS (SELECT DISTINCT call_name FROM tt),
means AS (
  SELECT t.call_name,
    (SELECT coalesce((SELECT s FROM sums WHERE sums.call_name = t.call_name AND success_segment = 'dormant'), 0) / n FROM sizes WHERE success_segment = 'dormant') AS dormant,
    (SELECT coalesce((SELECT s FROM sums WHERE sums.call_name = t.call_name AND success_segment = 'failure'), 0) / n FROM sizes WHERE success_segment = 'failure') AS failure,
    (SELECT coalesce((SELECT s FROM sums WHERE sums.call_name = t.call_name AND success_segment = 'success'), 0) / n FROM sizes WHERE success_segment = 'success') AS success,
    (SELECT coalesce((SELECT s FROM sums WHERE sums.call_name = t.call_name AND success_segment = 'unknown'), 0) / n FROM sizes WHERE success_segment = 'unknown') AS unknown
  FROM tools t)
"""

DIMENSION_NAMES = (
    "team_orientation, domain_knowledge_depth, operational_scope, data_flow_direction, autonomy_level, "
    "functional_archetype, tone_and_persona, execution_dataset, output_modality, domain_industry_vertical, "
    "state_persistence, external_integration_scope, use_case_context, implied_end_date"
)

CLASSIFIED_LONG_CTE = f"""
clong AS (
  UNPIVOT (SELECT agent_id, success_segment, {DIMENSION_NAMES} FROM classified)
  ON {DIMENSION_NAMES} INTO NAME dimension VALUE value)
"""

RETENTION_FLAGS = f"""
WITH {COHORT_CTE}
SELECT agent_id, agent_created_at, last_run_at, has_usage_after_7d FROM flagged
"""

SUCCESS_COHORT = f"WITH {COHORT_CTE} SELECT * FROM cohort"

SEGMENT_COUNTS = f"""
WITH {COHORT_CTE}
SELECT success_segment, count(*) AS agent_count FROM cohort GROUP BY 1
"""

COHORT_METADATA = f"""
WITH {COHORT_CTE}
SELECT (SELECT CAST(max(run_started_at) AS DATE) FROM runs) AS as_of_date,
       CAST(7 AS INTEGER) AS usage_days,
       count(*) AS total_agents,
       count(*) FILTER (WHERE success_segment = 'dormant') AS dormant,
       count(*) FILTER (WHERE success_segment = 'failure') AS failure,
       count(*) FILTER (WHERE success_segment = 'success') AS success,
       count(*) FILTER (WHERE success_segment = 'unknown') AS unknown
FROM cohort
"""

FIRST_RUN = """
SELECT agent_id, min(run_started_at) AS first_run_at, max(run_started_at) AS last_run_at,
       count(DISTINCT run_id) AS run_count
FROM runs WHERE agent_id IS NOT NULL GROUP BY agent_id
"""

AGENT_TRIGGER_COUNTS = f"WITH {COHORT_CTE}, {URUNS_CTE}, {TRIGGER_COUNTS_CTE} SELECT * FROM tc"

TRIGGER_MIX = f"""
WITH {COHORT_CTE}, {URUNS_CTE}, {TRIGGER_COUNTS_CTE},
mix AS (SELECT *, run_count * 100.0 / sum(run_count) OVER (PARTITION BY agent_id) AS pct FROM tc)
SELECT agent_id, success_segment, trigger_source, pct FROM mix WHERE trigger_source IS NOT NULL
"""

TRIGGER_TAXONOMY = f"""
WITH {COHORT_CTE}, {URUNS_CTE}, {TRIGGER_COUNTS_CTE}
SELECT trigger_source, sum(run_count) AS total_runs FROM tc WHERE trigger_source IS NOT NULL GROUP BY 1
"""

TRIGGER_BY_SEGMENT = f"""
WITH {COHORT_CTE}, {URUNS_CTE}, {TRIGGER_COUNTS_CTE},
mix AS (SELECT * FROM (SELECT *, run_count * 100.0 / sum(run_count) OVER (PARTITION BY agent_id) AS pct FROM tc)
        WHERE trigger_source IS NOT NULL),
pop AS (SELECT DISTINCT agent_id, success_segment FROM mix),
sizes AS (SELECT success_segment, count(*) AS n FROM pop GROUP BY 1),
trig AS (SELECT DISTINCT trigger_source FROM mix),
sums AS (SELECT trigger_source, success_segment, sum(pct) AS s FROM mix GROUP BY 1, 2)
SELECT t.trigger_source,
  (SELECT coalesce((SELECT s FROM sums WHERE sums.trigger_source = t.trigger_source AND success_segment = 'dormant'), 0) / n FROM sizes WHERE success_segment = 'dormant') AS dormant,
  (SELECT coalesce((SELECT s FROM sums WHERE sums.trigger_source = t.trigger_source AND success_segment = 'failure'), 0) / n FROM sizes WHERE success_segment = 'failure') AS failure,
  (SELECT coalesce((SELECT s FROM sums WHERE sums.trigger_source = t.trigger_source AND success_segment = 'success'), 0) / n FROM sizes WHERE success_segment = 'success') AS success,
  (SELECT coalesce((SELECT s FROM sums WHERE sums.trigger_source = t.trigger_source AND success_segment = 'unknown'), 0) / n FROM sizes WHERE success_segment = 'unknown') AS unknown
FROM trig t
"""

AGENT_RUN_COUNTS = f"""
WITH {COHORT_CTE}
SELECT agent_id, count(DISTINCT run_id) AS run_count FROM runs
WHERE agent_id IN (SELECT agent_id FROM cohort) GROUP BY 1
"""

AGENT_TOOL_TOTALS = f"""
WITH {COHORT_CTE}, {UTOOLS_CTE}
SELECT agent_id, call_name, count(*) AS total_calls FROM utools
WHERE agent_id IN (SELECT agent_id FROM cohort) GROUP BY 1, 2
"""

AGENT_TOOL_RATES = f"""
WITH {COHORT_CTE}, {UTOOLS_CTE}, pop AS (SELECT agent_id, success_segment FROM cohort), {TOOL_RATES_CTE}
SELECT agent_id, call_name, CAST(avg_per_run AS DOUBLE) AS avg_per_run FROM rates
"""

TOOL_TAXONOMY = f"""
WITH {COHORT_CTE}, {UTOOLS_CTE}
SELECT call_name, count(*) AS total_calls FROM utools
WHERE agent_id IN (SELECT agent_id FROM cohort) GROUP BY 1
"""

TOOL_BY_SEGMENT = f"""
WITH {COHORT_CTE}, {UTOOLS_CTE}, pop AS (SELECT agent_id, success_segment FROM cohort), {TOOL_RATES_CTE}
SELECT * FROM means
"""

CLASSIFIED_TOOL_BY_SEGMENT = f"""
WITH {COHORT_CTE}, {UTOOLS_CTE},
pop AS (SELECT agent_id, success_segment FROM cohort WHERE agent_id IN (SELECT agent_id FROM classifications)),
{TOOL_RATES_CTE}
SELECT * FROM means
"""

TOP_TOOLS_BY_SEGMENT = f"""
WITH {COHORT_CTE}, {UTOOLS_CTE}, pop AS (SELECT agent_id, success_segment FROM cohort), {TOOL_RATES_CTE},
tax AS (SELECT call_name, sum(total_calls) AS total_calls FROM tt GROUP BY 1),
top AS (SELECT CAST(row_number() OVER (ORDER BY total_calls DESC, call_name COLLATE "C" ASC) AS INTEGER) AS rank, * FROM tax)
SELECT top.rank, top.call_name, top.total_calls,
       coalesce(m.success, 0.0) AS mean_success, coalesce(m.failure, 0.0) AS mean_failure
FROM top LEFT JOIN means m USING (call_name) WHERE top.rank <= 12
"""

CLASSIFIED_COHORT = f"WITH {COHORT_CTE}, {CLASSIFIED_CTE} SELECT * FROM classified"

CLASSIFIED_SEGMENT_COUNTS = f"""
WITH {COHORT_CTE}, {CLASSIFIED_CTE}
SELECT success_segment, count(*) AS agent_count FROM classified GROUP BY 1
"""

CLASSIFIED_POPULATION = f"""
WITH {COHORT_CTE}, {CLASSIFIED_CTE}
SELECT success_segment, count(*) AS count,
       (SELECT avg(CASE WHEN success_segment = 'success' THEN 1.0 ELSE 0.0 END) FROM classified) AS success_rate
FROM classified GROUP BY 1
"""

SUCCESS_LABELS = f"""
WITH {COHORT_CTE}, {CLASSIFIED_CTE},
lab AS (SELECT agent_id, success_segment, CASE WHEN success_segment = 'success' THEN 1.0 ELSE 0.0 END AS label FROM classified)
SELECT agent_id, success_segment, CAST(label AS DOUBLE) AS label,
       (SELECT least(count(*) FILTER (WHERE label = 1), count(*) FILTER (WHERE label = 0)) >= 10 FROM lab) AS guard_passed
FROM lab
"""

AGENT_ATTRIBUTES = f"""
WITH {COHORT_CTE}, {URUNS_CTE}, {PRIMARY_CTE}
SELECT agent_id, success_segment, trigger_source, template_type,
       CAST(template_type = 'custom' AS INTEGER) AS template_is_custom,
       CAST(template_type NOT IN ('custom', 'unknown') AS INTEGER) AS template_is_templated
FROM attrs
"""

PRIMARY_TRIGGER = f"WITH {COHORT_CTE}, {URUNS_CTE}, {PRIMARY_CTE} SELECT * FROM ptrig"

PRIMARY_TEMPLATE = f"WITH {COHORT_CTE}, {URUNS_CTE}, {PRIMARY_CTE} SELECT * FROM ptmpl"

TEMPLATE_TAXONOMY = f"""
WITH {COHORT_CTE}, {URUNS_CTE}, {PRIMARY_CTE},
runs_by AS (
  SELECT coalesce(nullif(regexp_replace(template_type, '^\\s+|\\s+$', '', 'g'), ''), 'unknown') AS template_type, count(*) AS total_runs
  FROM uruns WHERE agent_id IN (SELECT agent_id FROM classifications) GROUP BY 1),
agents_by AS (
  SELECT template_type, count(*) AS agent_count,
         count(*) FILTER (WHERE success_segment = 'dormant') AS dormant,
         count(*) FILTER (WHERE success_segment = 'failure') AS failure,
         count(*) FILTER (WHERE success_segment = 'success') AS success
  FROM attrs GROUP BY 1)
SELECT coalesce(r.template_type, a.template_type) AS template_type,
       coalesce(r.total_runs, 0) AS total_runs, coalesce(a.agent_count, 0) AS agent_count,
       coalesce(a.dormant, 0) AS dormant, coalesce(a.failure, 0) AS failure, coalesce(a.success, 0) AS success
FROM runs_by r FULL OUTER JOIN agents_by a ON r.template_type = a.template_type
"""


def _crosstab(by: str, source: str) -> str:
    return f"""
SELECT {by},
       count(*) FILTER (WHERE success_segment = 'dormant') AS dormant,
       count(*) FILTER (WHERE success_segment = 'failure') AS failure,
       count(*) FILTER (WHERE success_segment = 'success') AS success,
       count(*) FILTER (WHERE success_segment = 'unknown') AS unknown,
       count(*) AS total,
       count(*) FILTER (WHERE success_segment = 'success') / count(*) AS success_rate
FROM {source} GROUP BY {by}
"""


PRIMARY_TRIGGER_CROSSTAB = f"WITH {COHORT_CTE}, {URUNS_CTE}, {PRIMARY_CTE} " + _crosstab("trigger_source", "attrs")

PRIMARY_TEMPLATE_CROSSTAB = f"WITH {COHORT_CTE}, {URUNS_CTE}, {PRIMARY_CTE} " + _crosstab("template_type", "attrs")

DIMENSION_CROSSTAB = f"WITH {COHORT_CTE}, {CLASSIFIED_CTE}, {CLASSIFIED_LONG_CTE} " + _crosstab(
    "dimension, value", "(SELECT * FROM clong WHERE value IS NOT NULL)"
)

TOP_VALUES_BY_SUCCESS = f"""
WITH {COHORT_CTE}, {CLASSIFIED_CTE}, {CLASSIFIED_LONG_CTE},
per AS (SELECT dimension, value, 100.0 * count(*) FILTER (WHERE success_segment = 'success') / count(*) AS success_pct,
               count(*) AS n_agents FROM clong WHERE value IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY success_pct DESC, value COLLATE "C" ASC) AS INTEGER) AS rank FROM per)
SELECT dimension, rank, value, CAST(success_pct AS DOUBLE) AS success_pct, n_agents FROM ranked WHERE rank <= 10
"""

DIMENSION_ONE_HOT = f"""
WITH {COHORT_CTE}, {CLASSIFIED_CTE},
clong AS (
  SELECT agent_id, unnest(string_split(replace('{DIMENSION_NAMES}', ' ', ''), ',')) AS dimension,
         unnest([{DIMENSION_NAMES}]) AS value
  FROM classified)
SELECT agent_id, dimension, dimension || '=' || coalesce(value, 'unknown') AS feature, 1.0::DOUBLE AS value FROM clong
"""



# ---------------------------------------------------------------- profiles

COLUMN_PROFILE_TEMPLATE = "SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_count FROM runs"

RUN_COLUMNS = (
    "run_id agent_id workspace_id run_by_user_id run_number run_started_at trigger_source trigger_surface_type "
    "trigger_surface_subtype template_type agent_model entitlement_name use_type run_duration_ms total_llm_call_count "
    "native_tool_call_count external_llm_call_count is_missing_tool_call_and_external_call_details ai_actions_consumed "
    "has_ai_uses_consumed total_external_llm_call_cost customer_billed_cost credits"
).split()

COLUMN_PROFILE = " UNION ALL ".join(COLUMN_PROFILE_TEMPLATE.format(c=c) for c in RUN_COLUMNS)

AGENT_NUMERIC_COLUMNS = (
    "agent_user_id workspace_id agent_creator_user_id agent_deleted_user_id schedule_count configured_agent_tool_count "
    "workspace_assets_doc_count workspace_assets_task_count private_assets_doc_count private_assets_task_count"
).split()

NUMERIC_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, "
    f"avg(CAST({c} AS DOUBLE)) AS mean FROM agents HAVING count({c}) > 0"
    for c in AGENT_NUMERIC_COLUMNS
)

TOP_VALUE_COLUMNS = "trigger_source template_type trigger_surface_type trigger_surface_subtype agent_model entitlement_name use_type".split()

TOP_VALUES = "WITH g AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM runs GROUP BY {c}" for c in TOP_VALUE_COLUMNS
) + """),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank,
             count(*) OVER (PARTITION BY column_name) AS n_groups FROM g)
SELECT column_name, rank, value, n, n_groups FROM r WHERE rank <= 8
"""

CALL_KEY_CARDINALITY = """
SELECT count(*) AS n_rows, count(DISTINCT agent_tool_id) AS n_calls, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT agent_id) AS n_agents, count(DISTINCT workspace_id) AS n_workspaces FROM calls
"""

# ---------------------------------------------------------------- typed tables

NUM_TEXT = "TRY_CAST(trim(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) AS DECIMAL(38,10))"


def _bigint_text(c: str) -> str:
    d = NUM_TEXT.format(c=c)
    return f"CASE WHEN {d} = floor({d}) THEN CAST({d} AS BIGINT) END"


def _flag_text(c: str) -> str:
    low = f"lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
    return f"CASE WHEN {low} = 'true' THEN true WHEN {low} = 'false' THEN false END"


TYPED_RUNS = f"""
SELECT run_id, agent_id, workspace_id, run_started_at, trigger_source, trigger_surface_type, trigger_surface_subtype, template_type,
       {_bigint_text('run_duration_ms')} AS run_duration_ms,
       {_bigint_text('external_llm_call_count')} AS external_llm_call_count,
       {NUM_TEXT.format(c='total_external_llm_call_cost')} AS total_external_llm_call_cost,
       {NUM_TEXT.format(c='customer_billed_cost')} AS customer_billed_cost,
       {NUM_TEXT.format(c='credits')} AS credits,
       {_flag_text('is_missing_tool_call_and_external_call_details')} AS is_missing_details
FROM (SELECT DISTINCT ON (run_id) * FROM runs)
"""

TYPED_CALLS = f"""
SELECT agent_tool_id, run_id, agent_id, call_type, call_name, parent_agent_tool_id, invocation_order,
       CASE WHEN regexp_matches(trim(call_started_at), '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?$')
            THEN TRY_CAST(trim(call_started_at) AS TIMESTAMP) END AS call_started_at,
       {_bigint_text('total_duration_ms')} AS total_duration_ms,
       {_flag_text('is_success')} AS is_success,
       {NUM_TEXT.format(c='cost')} AS cost,
       {_bigint_text('input_token_count')} AS input_token_count,
       {_bigint_text('output_token_count')} AS output_token_count
FROM (SELECT DISTINCT ON (agent_tool_id) * FROM calls)
"""

TYPED_AGENTS = """
SELECT agent_id, current_agent_status, workspace_id, agent_created_at, agent_deleted_at, schedule_count,
       TRY_CAST(schedule_ids AS VARCHAR[]) AS schedule_ids,
       TRY_CAST(configured_agent_tool_names AS VARCHAR[]) AS configured_agent_tool_names,
       agent_deleted_at IS NOT NULL AS is_deleted
FROM (SELECT DISTINCT ON (agent_id) * FROM agents)
"""

SEGMENT_PARTITIONED_EXPORT = SEGMENT_COUNTS

# ---------------------------------------------------------------- declared measures

AGENT_MEASURES = """
SELECT workspace_id, count(*) AS agents,
       count(*) FILTER (WHERE current_agent_status = 'active') AS agents_active,
       count(*) FILTER (WHERE agent_deleted_at IS NOT NULL) AS deleted_agents,
       avg(configured_agent_tool_count) AS avg_tool_count, avg(schedule_count) AS avg_schedule_count,
       CASE WHEN count(workspace_assets_doc_count) + count(private_assets_doc_count) > 0
            THEN CAST(coalesce(sum(workspace_assets_doc_count), 0) + coalesce(sum(private_assets_doc_count), 0) AS BIGINT) END AS total_doc_assets,
       CASE WHEN count(workspace_assets_task_count) + count(private_assets_task_count) > 0
            THEN CAST(coalesce(sum(workspace_assets_task_count), 0) + coalesce(sum(private_assets_task_count), 0) AS BIGINT) END AS total_task_assets
FROM (SELECT DISTINCT ON (agent_id) * FROM agents) GROUP BY workspace_id
""".replace("agents_active", "active_agents")

RUN_MEASURES = """
SELECT trigger_source, count(*) AS runs, count(DISTINCT agent_id) AS agents,
       CAST(sum(total_llm_call_count) AS BIGINT) AS total_llm_calls, avg(total_llm_call_count) AS avg_llm_calls,
       CAST(sum(native_tool_call_count) AS BIGINT) AS total_tool_calls, CAST(sum(ai_actions_consumed) AS BIGINT) AS total_ai_actions,
       count(*) FILTER (WHERE has_ai_uses_consumed) AS runs_with_ai
FROM (SELECT DISTINCT ON (run_id) * FROM runs) GROUP BY trigger_source
"""

CALL_MEASURES = f"""
SELECT vendor, count(*) AS calls, count(DISTINCT run_id) AS runs, count(DISTINCT agent_id) AS agents,
       count(*) FILTER (WHERE call_type = 'llm_call') AS llm_calls, count(*) FILTER (WHERE call_type = 'tool') AS tool_calls,
       count(*) FILTER (WHERE is_call_billed_to_customer) AS billed_calls,
       CAST(sum({NUM_TEXT.format(c='cost')}) AS DECIMAL(38,10)) AS total_cost,
       CAST(sum({NUM_TEXT.format(c='input_token_count')}) AS BIGINT) AS input_tokens,
       CAST(sum({NUM_TEXT.format(c='output_token_count')}) AS BIGINT) AS output_tokens
FROM (SELECT DISTINCT ON (agent_tool_id) * FROM calls) GROUP BY vendor
"""

CLASSIFICATION_MEASURES = f"""
WITH clong AS (
  SELECT unnest(string_split(replace('{DIMENSION_NAMES}', ' ', ''), ',')) AS dimension, unnest([{DIMENSION_NAMES}]) AS value
  FROM classifications)
SELECT dimension, value, count(*) AS agents, (SELECT count(*) FROM classifications) AS total_agents FROM clong GROUP BY 1, 2
"""

MONTHLY_RUN_MEASURES = f"""
SELECT CAST(date_trunc('month', run_started_at) AS DATE) AS month, count(*) AS runs, count(DISTINCT agent_id) AS agents,
       CAST(sum({NUM_TEXT.format(c='customer_billed_cost')}) AS DECIMAL(38,10)) AS billed_cost
FROM (SELECT DISTINCT ON (run_id) * FROM runs) WHERE run_started_at IS NOT NULL GROUP BY 1
"""

COST_BY_CLASSIFICATION = f"""
WITH arch AS (SELECT agent_id, functional_archetype FROM classifications WHERE agent_id IN (SELECT agent_id FROM agents)),
r AS (SELECT a.functional_archetype, count(*) AS runs, sum({NUM_TEXT.format(c='customer_billed_cost')}) AS billed_cost
      FROM (SELECT DISTINCT ON (run_id) * FROM runs) x LEFT JOIN arch a USING (agent_id) GROUP BY 1),
c AS (SELECT a.functional_archetype, count(*) AS calls
      FROM (SELECT DISTINCT ON (agent_tool_id) * FROM calls) x LEFT JOIN arch a USING (agent_id) GROUP BY 1)
SELECT coalesce(r.functional_archetype, c.functional_archetype) AS functional_archetype,
       coalesce(r.runs, 0) AS runs, coalesce(c.calls, 0) AS calls, CAST(r.billed_cost AS DECIMAL(38,10)) AS billed_cost
FROM r FULL OUTER JOIN c ON r.functional_archetype IS NOT DISTINCT FROM c.functional_archetype
"""

CLASSIFICATION_COVERAGE = """
WITH ids AS (SELECT DISTINCT agent_id FROM agents)
SELECT count(*) AS agents, count(*) FILTER (WHERE agent_id IN (SELECT agent_id FROM classifications)) AS classified_agents,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE agent_id IN (SELECT agent_id FROM classifications)) / count(*) END AS coverage
FROM ids
"""

RUN_COST_DURATION_MEASURES = f"""
SELECT agent_model, count(*) AS runs,
       CAST(sum({NUM_TEXT.format(c='run_duration_ms')}) AS DECIMAL(38,0)) AS total_duration_ms,
       CAST(avg({NUM_TEXT.format(c='run_duration_ms')}) AS DOUBLE) AS avg_duration_ms,
       CAST(sum({NUM_TEXT.format(c='total_external_llm_call_cost')}) AS DECIMAL(38,10)) AS total_llm_cost,
       CAST(avg({NUM_TEXT.format(c='total_external_llm_call_cost')}) AS DOUBLE) AS avg_llm_cost,
       CAST(sum({NUM_TEXT.format(c='customer_billed_cost')}) AS DECIMAL(38,10)) AS total_billed_cost,
       CAST(avg({NUM_TEXT.format(c='customer_billed_cost')}) AS DOUBLE) AS avg_billed_cost,
       CAST(sum({NUM_TEXT.format(c='credits')}) AS DECIMAL(38,10)) AS total_credits
FROM (SELECT DISTINCT ON (run_id) * FROM runs) GROUP BY agent_model
"""

PER_ENTITY_RATIOS = """
WITH r AS (SELECT workspace_id, count(*) AS runs, count(DISTINCT agent_id) AS agents FROM (SELECT DISTINCT ON (run_id) * FROM runs) GROUP BY 1),
c AS (SELECT workspace_id, count(*) AS calls FROM (SELECT DISTINCT ON (agent_tool_id) * FROM calls) GROUP BY 1),
j AS (SELECT coalesce(r.workspace_id, c.workspace_id) AS workspace_id, coalesce(r.runs, 0) AS runs,
             coalesce(r.agents, 0) AS agents, coalesce(c.calls, 0) AS calls
      FROM r FULL OUTER JOIN c ON r.workspace_id IS NOT DISTINCT FROM c.workspace_id)
SELECT *, CASE WHEN agents > 0 THEN runs / agents END AS runs_per_agent, CASE WHEN runs > 0 THEN calls / runs END AS calls_per_run FROM j
"""

TOOL_SUCCESS_RATE = f"""
SELECT call_type, call_name, count(*) AS calls,
       count(*) FILTER (WHERE {_flag_text('is_success')}) AS successful,
       count(*) FILTER (WHERE {_flag_text('is_success')}) / count(*) AS success_rate
FROM (SELECT DISTINCT ON (agent_tool_id) * FROM calls) GROUP BY 1, 2
"""

TRIGGER_SURFACE_MIX = f"""
WITH {COHORT_CTE}, {URUNS_CTE},
s AS (SELECT * FROM uruns WHERE agent_id IN (SELECT agent_id FROM cohort))
SELECT trigger_surface_type, trigger_surface_subtype, count(*) AS total_runs, count(DISTINCT agent_id) AS agent_count,
       count(*) / (SELECT count(*) FROM s) AS run_share
FROM s GROUP BY 1, 2
"""

EXTRA = {
    "column_profile": COLUMN_PROFILE,
    "numeric_profile": NUMERIC_PROFILE,
    "top_values": TOP_VALUES,
    "call_key_cardinality": CALL_KEY_CARDINALITY,
    "typed_runs": TYPED_RUNS,
    "typed_calls": TYPED_CALLS,
    "typed_agents": TYPED_AGENTS,
    "segment_partitioned_export": SEGMENT_PARTITIONED_EXPORT,
    "agent_measures": AGENT_MEASURES,
    "run_measures": RUN_MEASURES,
    "call_measures": CALL_MEASURES,
    "classification_measures": CLASSIFICATION_MEASURES,
    "monthly_run_measures": MONTHLY_RUN_MEASURES,
    "cost_by_classification": COST_BY_CLASSIFICATION,
    "classification_coverage": CLASSIFICATION_COVERAGE,
    "run_cost_duration_measures": RUN_COST_DURATION_MEASURES,
    "per_entity_ratios": PER_ENTITY_RATIOS,
    "tool_success_rate": TOOL_SUCCESS_RATE,
    "trigger_surface_mix": TRIGGER_SURFACE_MIX,
}


# ---------------------------------------------------------------- feature matrix and correlations

FEATURE_MATRIX_CTE = f"""
{COHORT_CTE}, {URUNS_CTE}, {PRIMARY_CTE}, {UTOOLS_CTE}, {CLASSIFIED_CTE},
pop AS (SELECT agent_id, success_segment FROM classified),
{TOOL_RATES_CTE},
clong_all AS (
  SELECT agent_id, unnest(string_split(replace('{DIMENSION_NAMES}', ' ', ''), ',')) AS dimension,
         unnest([{DIMENSION_NAMES}]) AS value
  FROM classified),
fm AS (
  SELECT agent_id, 'prompts' AS feature_group, dimension, dimension || '=' || coalesce(value, 'unknown') AS feature, 1.0::DOUBLE AS value FROM clong_all
  UNION ALL SELECT agent_id, 'triggers', NULL, 'trigger=' || trigger_source, 1.0 FROM attrs
  UNION ALL SELECT agent_id, 'templates', NULL, 'template=' || template_type, 1.0 FROM attrs
  UNION ALL SELECT agent_id, 'templates', NULL, 'template_is_custom', 1.0 FROM attrs WHERE template_type = 'custom'
  UNION ALL SELECT agent_id, 'templates', NULL, 'template_is_templated', 1.0 FROM attrs WHERE template_type NOT IN ('custom', 'unknown')
  UNION ALL SELECT agent_id, 'tools', NULL, call_name, CAST(avg_per_run AS DOUBLE) FROM rates WHERE avg_per_run > 0),
vocab AS (SELECT DISTINCT feature_group, dimension, feature FROM fm),
dense AS (
  SELECT p.agent_id, v.feature, coalesce(f.value, 0.0) AS x
  FROM pop p CROSS JOIN (SELECT DISTINCT feature FROM fm) v
  LEFT JOIN fm f ON f.agent_id = p.agent_id AND f.feature = v.feature),
fstats AS (SELECT feature, avg(x) AS m, stddev_pop(x) AS sd, min(x) = max(x) AS constant FROM dense GROUP BY feature),
corr_raw AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.x, b.x) AS r
  FROM dense a JOIN dense b USING (agent_id) GROUP BY 1, 2),
corrs AS (
  SELECT c.feature_a, c.feature_b,
         CASE WHEN sa.constant OR sb.constant THEN NULL WHEN c.feature_a = c.feature_b THEN 1.0
              ELSE round(greatest(-1.0, least(1.0, c.r)), 12) END AS correlation
  FROM corr_raw c JOIN fstats sa ON sa.feature = c.feature_a JOIN fstats sb ON sb.feature = c.feature_b),
axes AS (
  SELECT feature, feature_group,
         CASE WHEN feature_group = 'prompts' THEN dimension
              WHEN feature_group = 'tools' THEN 'tools_g' || CAST((row_number() OVER (PARTITION BY feature_group ORDER BY feature COLLATE "C") - 1) // 6 + 1 AS VARCHAR)
              ELSE feature_group END AS axis
  FROM vocab),
blocks AS (
  SELECT ga.feature_group || '_vs_' || gb.feature_group AS block, ga.feature_group AS group_a, gb.feature_group AS group_b,
         c.feature_a, c.feature_b, c.correlation
  FROM corrs c JOIN vocab ga ON ga.feature = c.feature_a JOIN vocab gb ON gb.feature = c.feature_b),
topdim AS (
  SELECT * FROM (
    SELECT v.dimension, CASE WHEN b.correlation > 0 THEN 'positive' ELSE 'negative' END AS sign,
           b.feature_a AS classification_feature, b.feature_b AS external_feature, b.correlation,
           CAST(row_number() OVER (PARTITION BY v.dimension, b.correlation > 0
                ORDER BY CASE WHEN b.correlation > 0 THEN -b.correlation ELSE b.correlation END,
                         b.feature_a COLLATE "C", b.feature_b COLLATE "C") AS INTEGER) AS rank
    FROM blocks b JOIN vocab v ON v.feature = b.feature_a
    WHERE b.group_a = 'prompts'
      AND (b.group_b IN ('triggers', 'tools') OR (b.group_b = 'templates' AND b.feature_b LIKE 'template=%'))
      AND b.correlation IS NOT NULL AND NOT isnan(b.correlation) AND b.correlation <> 0)
  WHERE rank <= 10)
"""

READOUT_DIMS_SQL = (
    "'functional_archetype', 'execution_dataset', 'domain_knowledge_depth', 'operational_scope', 'data_flow_direction', "
    "'autonomy_level', 'tone_and_persona', 'domain_industry_vertical', 'external_integration_scope', 'use_case_context', 'implied_end_date'"
)

FULL_FEATURE_MATRIX = f"WITH {FEATURE_MATRIX_CTE} SELECT agent_id, feature_group, dimension, feature, value FROM fm"

FEATURE_AXES = f"""
WITH {FEATURE_MATRIX_CTE}
SELECT axis, feature_group, feature, CAST(row_number() OVER (PARTITION BY axis ORDER BY feature COLLATE "C") AS INTEGER) AS position FROM axes
"""

STANDARDIZED_FEATURES = f"""
WITH {FEATURE_MATRIX_CTE}
SELECT d.agent_id, d.feature, CASE WHEN s.constant OR s.sd = 0 THEN 0.0 ELSE (d.x - s.m) / s.sd END AS z
FROM dense d JOIN fstats s USING (feature)
"""

FEATURE_CORRELATIONS = f"WITH {FEATURE_MATRIX_CTE} SELECT feature_a, feature_b, correlation FROM corrs"

CORRELATION_BLOCKS = f"WITH {FEATURE_MATRIX_CTE} SELECT * FROM blocks"

CORRELATION_GRID = f"""
WITH {FEATURE_MATRIX_CTE}
SELECT ra.axis AS row_axis, ca.axis AS col_axis, c.feature_a, c.feature_b, c.correlation
FROM corrs c JOIN axes ra ON ra.feature = c.feature_a JOIN axes ca ON ca.feature = c.feature_b
"""

TOP_DIMENSION_CORRELATIONS = f"""
WITH {FEATURE_MATRIX_CTE}
SELECT dimension, sign, rank, classification_feature, external_feature, correlation FROM topdim
"""

TOP_TOOLS_PER_VALUE = f"""
WITH {FEATURE_MATRIX_CTE},
picked AS (
  SELECT t.*, CAST(row_number() OVER (PARTITION BY classification_feature, sign ORDER BY abs(correlation) DESC, external_feature COLLATE "C") AS INTEGER) AS r2
  FROM topdim t JOIN vocab v ON v.feature = t.external_feature AND v.feature_group = 'tools'
  WHERE t.dimension IN ({READOUT_DIMS_SQL}) AND abs(t.correlation) >= 0.05)
SELECT dimension, classification_feature, sign, r2 AS rank, external_feature AS tool, correlation FROM picked WHERE r2 <= 6
"""

TOP_PROMPTS_PER_VALUE = f"""
WITH {FEATURE_MATRIX_CTE},
pv AS (SELECT feature, dimension FROM vocab WHERE feature_group = 'prompts'),
pairs AS (
  SELECT a.dimension, c.feature_a AS classification_feature, CASE WHEN c.correlation > 0 THEN 'positive' ELSE 'negative' END AS sign,
         c.feature_b AS other_feature, c.correlation
  FROM corrs c JOIN pv a ON a.feature = c.feature_a JOIN pv b ON b.feature = c.feature_b
  WHERE a.dimension IN ({READOUT_DIMS_SQL}) AND a.dimension <> b.dimension
    AND c.correlation IS NOT NULL AND NOT isnan(c.correlation) AND abs(c.correlation) >= 0.05),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY classification_feature, sign ORDER BY abs(correlation) DESC, other_feature COLLATE "C") AS INTEGER) AS rank
  FROM pairs)
SELECT dimension, classification_feature, sign, rank, other_feature, correlation FROM ranked WHERE rank <= 6
UNION ALL
SELECT dimension, feature, NULL, NULL, NULL, NULL FROM pv
WHERE dimension IN ({READOUT_DIMS_SQL}) AND feature NOT IN (SELECT classification_feature FROM ranked)
"""

QUARTILE_BIN_COUNTS = f"""
WITH {COHORT_CTE}, {UTOOLS_CTE}, pop AS (SELECT agent_id, success_segment FROM cohort), {TOOL_RATES_CTE},
vals AS (
  SELECT t.call_name, p.agent_id, coalesce(r.avg_per_run, 0.0) AS x
  FROM pop p CROSS JOIN tools t LEFT JOIN rates r ON r.agent_id = p.agent_id AND r.call_name = t.call_name),
q AS (SELECT call_name, min(x) AS lo, max(x) AS hi, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
             quantile_cont(x, 0.75) AS q75 FROM vals GROUP BY 1),
binned AS (
  SELECT v.call_name, 'disjoint' AS mode,
         CASE WHEN x <= q25 THEN 'q1' WHEN x <= q50 THEN 'q2' WHEN x <= q75 THEN 'q3' ELSE 'q4' END AS value_bin
  FROM vals v JOIN q USING (call_name)
  UNION ALL SELECT v.call_name, 'overlapping', 'q1' FROM vals v JOIN q USING (call_name) WHERE x >= lo AND x <= q25
  UNION ALL SELECT v.call_name, 'overlapping', 'q2' FROM vals v JOIN q USING (call_name) WHERE x >= q25 AND x <= q50
  UNION ALL SELECT v.call_name, 'overlapping', 'q3' FROM vals v JOIN q USING (call_name) WHERE x >= q50 AND x <= q75
  UNION ALL SELECT v.call_name, 'overlapping', 'q4' FROM vals v JOIN q USING (call_name) WHERE x >= q75 AND x <= hi)
SELECT call_name, mode, value_bin, count(*) AS n_agents FROM binned GROUP BY 1, 2, 3
"""

FEATURES = {
    "full_feature_matrix": FULL_FEATURE_MATRIX,
    "feature_axes": FEATURE_AXES,
    "standardized_features": STANDARDIZED_FEATURES,
    "feature_correlations": FEATURE_CORRELATIONS,
    "top_dimension_correlations": TOP_DIMENSION_CORRELATIONS,
    "top_tools_per_value": TOP_TOOLS_PER_VALUE,
    "top_prompts_per_value": TOP_PROMPTS_PER_VALUE,
    "quartile_bin_counts": QUARTILE_BIN_COUNTS,
}


# ---------------------------------------------------------------- streams and chains

_DIMENSIONS = (
    "team_orientation, domain_knowledge_depth, operational_scope, data_flow_direction, autonomy_level, functional_archetype, tone_and_persona, "
    "execution_dataset, output_modality, domain_industry_vertical, state_persistence, external_integration_scope, use_case_context, implied_end_date"
)


def _joined(source: str, facts: str, key: str, parents: str, attributes: str, measures: dict[str, str]) -> str:
    """One source's measures by each attribute of its parent, from the joined facts themselves."""
    columns = ", ".join(f"CAST({value} AS DOUBLE) AS {name}" for name, value in measures.items())
    sliced = " UNION ALL ".join(
        f"SELECT '{attribute}' AS attribute, p.{attribute} AS value, {columns} FROM {facts} f LEFT JOIN {parents} p ON f.{key} = p.{key} GROUP BY p.{attribute}"
        for attribute in attributes.split(", ")
    )
    return f"SELECT '{source}' AS source, attribute, value, measure, amount FROM (UNPIVOT ({sliced}) ON {', '.join(measures)} INTO NAME measure VALUE amount)"


_NUMBER = "TRY_CAST(trim(f.{}) AS DECIMAL(38,10))"
_CALLS = {
    "calls": "count(*)",
    "runs": "count(DISTINCT f.run_id)",
    "agents": "count(DISTINCT f.agent_id)",
    "llm_calls": "count(*) FILTER (f.call_type = 'llm_call')",
    "tool_calls": "count(*) FILTER (f.call_type = 'tool')",
    "billed_calls": "count(*) FILTER (f.is_call_billed_to_customer)",
    "total_cost": f"sum({_NUMBER.format('cost')})",
    "input_tokens": f"sum({_NUMBER.format('input_token_count')})",
    "output_tokens": f"sum({_NUMBER.format('output_token_count')})",
}
_AGENTS = {
    "agents": "count(*)",
    "active_agents": "count(*) FILTER (f.current_agent_status = 'active')",
    "deleted_agents": "count(f.agent_deleted_at)",
    "avg_tool_count": "avg(f.configured_agent_tool_count)",
    "avg_schedule_count": "avg(f.schedule_count)",
    "total_doc_assets": "CASE WHEN count(f.workspace_assets_doc_count) + count(f.private_assets_doc_count) > 0 THEN coalesce(sum(f.workspace_assets_doc_count), 0) + coalesce(sum(f.private_assets_doc_count), 0) END",
    "total_task_assets": "CASE WHEN count(f.workspace_assets_task_count) + count(f.private_assets_task_count) > 0 THEN coalesce(sum(f.workspace_assets_task_count), 0) + coalesce(sum(f.private_assets_task_count), 0) END",
}
_RUNS = {
    "runs": "count(DISTINCT f.run_id)",
    "agents": "count(DISTINCT f.agent_id)",
    "total_llm_calls": "sum(f.total_llm_call_count)",
    "avg_llm_calls": "avg(f.total_llm_call_count)",
    "total_tool_calls": "sum(f.native_tool_call_count)",
    "total_ai_actions": "sum(f.ai_actions_consumed)",
    "runs_with_ai": "count(*) FILTER (f.has_ai_uses_consumed)",
}
JOINED_MEASURES = f"""
WITH ua AS (SELECT DISTINCT ON (agent_id) * FROM agents), ur AS (SELECT DISTINCT ON (run_id) * FROM runs), uc AS (SELECT DISTINCT ON (agent_tool_id) * FROM calls),
pa AS (SELECT ua.agent_id, current_agent_status, {_DIMENSIONS} FROM ua LEFT JOIN classifications USING (agent_id))
{_joined('agents', 'ua', 'agent_id', 'pa', f'current_agent_status, {_DIMENSIONS}', _AGENTS)}
UNION ALL {_joined('runs', 'ur', 'agent_id', 'pa', f'current_agent_status, {_DIMENSIONS}', _RUNS)}
UNION ALL {_joined('calls', 'uc', 'agent_id', 'pa', f'current_agent_status, {_DIMENSIONS}', _CALLS)}
UNION ALL {_joined('calls', 'uc', 'run_id', 'ur', 'trigger_source, template_type, agent_model', _CALLS)}
"""

CALL_CHAIN_ROOTS = """
WITH RECURSIVE nodes AS (SELECT DISTINCT ON (agent_tool_id) agent_tool_id, parent_agent_tool_id FROM calls),
lnk AS (
  SELECT n.agent_tool_id,
         CASE WHEN n.parent_agent_tool_id IN (SELECT agent_tool_id FROM nodes) THEN n.parent_agent_tool_id END AS parent
  FROM nodes n),
walk(start, cur, depth) AS (
  SELECT agent_tool_id, agent_tool_id, 0 FROM lnk
  UNION ALL
  SELECT w.start, l.parent, w.depth + 1 FROM walk w JOIN lnk l ON l.agent_tool_id = w.cur
  WHERE l.parent IS NOT NULL AND w.depth < 200),
roots AS (SELECT w.start, w.cur AS root, w.depth FROM walk w JOIN lnk l ON l.agent_tool_id = w.cur WHERE l.parent IS NULL),
sized AS (SELECT root, count(*) AS chain_size FROM roots GROUP BY root)
SELECT n.agent_tool_id, r.root AS root_agent_tool_id, CAST(r.depth AS INTEGER) AS depth, s.chain_size
FROM nodes n LEFT JOIN roots r ON r.start = n.agent_tool_id LEFT JOIN sized s ON s.root = r.root
"""

MONTHLY_AGENT_TURNOVER = """
WITH used AS (
  SELECT DISTINCT r.agent_id, CAST(date_trunc('month', run_started_at) AS DATE) AS m
  FROM runs r SEMI JOIN agents a ON r.agent_id = a.agent_id WHERE run_started_at IS NOT NULL),
months AS (SELECT DISTINCT agent_id, CAST(m + INTERVAL (i) MONTH AS DATE) AS month FROM used, (VALUES (0), (1)) v(i)),
state AS (
  SELECT agent_id, month, EXISTS (FROM used u WHERE u.agent_id = x.agent_id AND u.m = x.month) AS now,
         EXISTS (FROM used u WHERE u.agent_id = x.agent_id AND u.m = x.month - INTERVAL 1 MONTH) AS before,
         EXISTS (FROM used u WHERE u.agent_id = x.agent_id AND u.m < x.month) AS ever
  FROM months x WHERE month <= (SELECT max(run_started_at) FROM runs))
SELECT functional_archetype, month, count(*) FILTER (now) AS active_agents, count(*) FILTER (now AND NOT ever) AS new_agents,
       count(*) FILTER (now AND before) AS kept_agents, count(*) FILTER (now AND ever AND NOT before) AS revived_agents,
       count(*) FILTER (before AND NOT now) AS lapsed_agents
FROM state LEFT JOIN classifications USING (agent_id) GROUP BY ALL
"""

ACTIVATION_FUNNEL = """
WITH born AS (
  SELECT DISTINCT agent_id, agent_created_at AS t0 FROM agents WHERE agent_created_at + INTERVAL 168 HOUR <= (SELECT max(run_started_at) FROM runs)),
own AS (SELECT b.agent_id, t0, run_started_at AS t, trigger_source AS src FROM born b JOIN runs r ON r.agent_id = b.agent_id AND run_started_at >= t0),
firsts AS (
  SELECT agent_id, min(t) AS run, min(t) FILTER (coalesce(trim(src, ' '), '') <> 'introduction') AS used, min(t) FILTER (t >= t0 + INTERVAL 168 HOUR) AS late
  FROM own GROUP BY agent_id),
reached AS (
  SELECT functional_archetype, t0, run, used, CASE WHEN used IS NOT NULL THEN late END AS retained
  FROM born LEFT JOIN firsts USING (agent_id) LEFT JOIN classifications USING (agent_id)),
steps AS (
  SELECT functional_archetype, 'created' AS step, count(*) AS agents, NULL AS previous, 0.0 AS median_hours FROM reached GROUP BY ALL
  UNION ALL SELECT functional_archetype, 'run', count(run), count(*), median(epoch_us(run - t0) / 3.6e9) FROM reached GROUP BY ALL
  UNION ALL SELECT functional_archetype, 'used', count(used), count(run), median(epoch_us(used - t0) / 3.6e9) FROM reached GROUP BY ALL
  UNION ALL SELECT functional_archetype, 'retained', count(retained), count(used), median(epoch_us(retained - t0) / 3.6e9) FROM reached GROUP BY ALL)
SELECT functional_archetype, step, agents, CASE WHEN previous > 0 THEN agents / previous END AS share_of_previous, median_hours FROM steps
"""

JOINS = {
    "call_chain_roots": CALL_CHAIN_ROOTS,
    "joined_measures": JOINED_MEASURES,
    "monthly_agent_turnover": MONTHLY_AGENT_TURNOVER,
    "activation_funnel": ACTIVATION_FUNNEL,
}


def reference_sql() -> dict[str, str]:
    """Job name to its SQL statement."""
    return {
        "retention_flags": RETENTION_FLAGS,
        "segment_counts": SEGMENT_COUNTS,
        "cohort_metadata": COHORT_METADATA,
        "first_run": FIRST_RUN,
        "agent_trigger_counts": AGENT_TRIGGER_COUNTS,
        "trigger_mix": TRIGGER_MIX,
        "trigger_taxonomy": TRIGGER_TAXONOMY,
        "trigger_by_segment": TRIGGER_BY_SEGMENT,
        "agent_run_counts": AGENT_RUN_COUNTS,
        "agent_tool_totals": AGENT_TOOL_TOTALS,
        "agent_tool_rates": AGENT_TOOL_RATES,
        "tool_taxonomy": TOOL_TAXONOMY,
        "tool_by_segment": TOOL_BY_SEGMENT,
        "classified_tool_by_segment": CLASSIFIED_TOOL_BY_SEGMENT,
        "top_tools_by_segment": TOP_TOOLS_BY_SEGMENT,
        "classified_cohort": CLASSIFIED_COHORT,
        "classified_segment_counts": CLASSIFIED_SEGMENT_COUNTS,
        "classified_population": CLASSIFIED_POPULATION,
        "success_labels": SUCCESS_LABELS,
        "agent_attributes": AGENT_ATTRIBUTES,
        "primary_trigger": PRIMARY_TRIGGER,
        "primary_template": PRIMARY_TEMPLATE,
        "template_taxonomy": TEMPLATE_TAXONOMY,
        "primary_trigger_crosstab": PRIMARY_TRIGGER_CROSSTAB,
        "primary_template_crosstab": PRIMARY_TEMPLATE_CROSSTAB,
        "dimension_crosstab": DIMENSION_CROSSTAB,
        "top_values_by_success": TOP_VALUES_BY_SUCCESS,
        "dimension_one_hot": DIMENSION_ONE_HOT,
        **EXTRA,
        **FEATURES,
        **JOINS,
    }
