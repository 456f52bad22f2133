"""Jobs compared row for row with reference SQL evaluated by DuckDB over the same tables."""

import pytest

from tests.compare import assert_same
from vitalake.plans import cohorts, records, reports, vocabulary
from vitalake.plans import reference_sql as R

CASES = [
    ("ingest_ehr_status", records.ingest_ehr_status, R.INGEST_EHR_STATUS_SQL),
    ("ingest_compositions", records.ingest_compositions, R.INGEST_COMPOSITIONS_SQL),
    ("latest_versions", records.latest_versions, R.LATEST_VERSIONS_SQL),
    ("split_version_uids", records.split_version_uids, R.SPLIT_VERSION_UIDS_SQL),
    ("pivot_observations", records.pivot_observations, R.PIVOT_OBSERVATIONS_SQL),
    ("high_systolic_by_facility", cohorts.high_systolic_by_facility, R.HIGH_SYSTOLIC_BY_FACILITY_SQL),
    ("ehr_contains", records.ehr_contains, R.EHR_CONTAINS_SQL),
    ("count_compositions", records.count_compositions, R.COUNT_COMPOSITIONS_SQL),
    ("count_ehrs", records.count_ehrs, R.COUNT_EHRS_SQL),
    ("compositions_of_template", records.compositions_of_template, R.COMPOSITIONS_OF_TEMPLATE_SQL),
    ("assign_export_pages", records.assign_export_pages, R.ASSIGN_EXPORT_PAGES_SQL),
    ("duplicate_report", reports.duplicate_report, R.DUPLICATE_REPORT_SQL),
    ("late_arrival_report", reports.late_arrival_report, R.LATE_ARRIVAL_REPORT_SQL),
    ("read_concepts", vocabulary.read_concepts, R.READ_CONCEPTS_SQL),
    ("bp_monthly_summary", reports.bp_monthly_summary, R.BP_MONTHLY_SUMMARY_SQL),
    ("reading_gaps", reports.reading_gaps, R.READING_GAPS_SQL),
    ("cohort_counts_by_year", cohorts.cohort_counts_by_year, R.COHORT_COUNTS_BY_YEAR_SQL),
    ("derive_pressures", records.derive_pressures, R.DERIVE_PRESSURES_SQL),
    ("select_ehrs", records.select_ehrs, R.SELECT_EHRS_SQL),
    ("mask_small_counts", cohorts.mask_small_counts, R.MASK_SMALL_COUNTS_SQL),
    ("cohort_size", cohorts.cohort_size, R.COHORT_SIZE_SQL),
    ("cohort_criterion", cohorts.cohort_criterion, R.COHORT_CRITERION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_select_ehrs_filters_match_reference_sql(spark, sf01):
    all_ids = [r["ehr_id"] for r in records.select_ehrs(spark, sf01).orderBy("ehr_id").limit(5).collect()]
    ids = all_ids[:4] + ["no-such-ehr", all_ids[0].upper()]
    got = records.select_ehrs(spark, sf01, ids=ids, queryable=True)
    listed = ", ".join(f"'{i}'" for i in ids)
    sql = f"SELECT * FROM ({R.SELECT_EHRS_SQL}) WHERE ehr_id IN ({listed}) AND is_queryable"
    assert_same(got, sf01, sql)
