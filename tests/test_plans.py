"""Physical plans: filters reach the Parquet scan, projections are pruned, no row-at-a-time UDFs."""

from lotwise.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_range_is_pushed_to_the_ticket_scan(spark, sf001):
    text = plan_text(jobs.daily_report(spark, sf001))
    assert "PushedFilters: [IsNotNull(check_in_time), GreaterThanOrEqual(check_in_time" in text


def test_report_reads_only_the_columns_it_needs(spark, sf001):
    text = plan_text(jobs.daily_report(spark, sf001))
    assert "ReadSchema: struct<id:bigint,check_in_time:timestamp_ntz,payment_status:string>" \
        in text
    assert "notes" not in text


def test_reports_and_searches_stay_in_the_jvm(spark, sf001):
    for job in (jobs.daily_report, jobs.cashier_report, jobs.search_vehicles,
                jobs.search_tickets, jobs.reconcile_shifts, jobs.hourly_occupancy,
                jobs.constraint_violations, jobs.audit_field_changes):
        text = plan_text(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_search_cuts_each_term_to_its_top_rows_before_the_shuffle(spark, sf001):
    text = plan_text(jobs.search_vehicles(spark, sf001))
    assert "WindowGroupLimit" in text
