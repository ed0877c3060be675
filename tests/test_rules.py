"""Hand-computed cases for the rules that are easy to get wrong."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from loanlens.config import CORE, DEFAULT_PARAMS, LOC, PLUS
from loanlens.functions.dates import calendar_months, div_toward_zero, elapsed_months
from loanlens.functions.segments import channel_source
from loanlens.functions.versions import current_at
from loanlens.operators import applications as apl
from loanlens.operators import events as ev
from loanlens.operators import receivables as rcv
from loanlens.operators.calendar import shift_business_days
from loanlens.operators.loan_base import loan_base_rows
from loanlens.plans import cohort
from rows import table

D = dt.date


def one_col(df, col):
    return [r[col] for r in df.collect()]


def test_elapsed_months_completes_on_day_of_month(spark):
    pairs = [(D(2020, 1, 31), D(2020, 2, 29), 0), (D(2020, 1, 31), D(2020, 3, 1), 1),
             (D(2020, 1, 15), D(2020, 2, 1), 0), (D(2020, 3, 1), D(2020, 1, 31), -1),
             (D(2019, 12, 31), D(2020, 1, 31), 1), (D(2020, 1, 31), D(2020, 1, 15), 0)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a date, b date")
    got = one_col(df.select(elapsed_months("a", "b").alias("m")), "m")
    assert got == [m for *_, m in pairs]


def test_calendar_months_ignore_the_day(spark):
    df = spark.createDataFrame([(D(2020, 1, 31), D(2020, 2, 1))], "a date, b date")
    assert one_col(df.select(calendar_months("a", "b").alias("m")), "m") == [1]


def test_retention_days_divide_toward_zero(spark):
    df = spark.createDataFrame([(-30,), (-29,), (29,), (30,), (None,)], "d int")
    got = one_col(df.select((div_toward_zero("d", 30) + 1).alias("m")), "m")
    assert got == [0, 1, 1, 2, None]


def test_channel_source_strips_six_characters(spark):
    labels = ["New - Lead", "Previous", "Walk", "abc", None]
    df = spark.createDataFrame([(x,) for x in labels], "c string")
    core = one_col(df.select(channel_source("c", True).alias("s")), "s")
    plus = one_col(df.select(channel_source("c", False).alias("s")), "s")
    assert core == ["Lead", "Other", "lk", "", "Other"]
    assert plus == ["Lead", "Other", "lk", "", None]


def test_term_months_rounded_and_truncated(spark):
    apps = table(spark, "applications", [{"application_number": 1, "loan_funded": 1, "loan_term_in_days": 195},
                                         {"application_number": 2, "loan_funded": 1, "loan_term_in_days": 180}])
    got = sorted((r.application_number, r.term_months_rounded, r.term_months_truncated)
                 for r in apl.term_months(apps).collect())
    assert got == [(1, 7, 6), (2, 6, 6)]


def test_monthly_payment_normalised_to_30_days(spark):
    rows = [
        {"application_number": 1, "loan_funded": 1, "loan_number_of_payments": 26,
         "payment_amount": Decimal("50.00"), "loan_term_in_days": 360},
        {"application_number": 2, "loan_funded": 1, "loan_number_of_payments": 26,
         "payment_amount": None, "loan_term_in_days": 360},
        {"application_number": 3, "loan_funded": 0, "loan_number_of_payments": 26,
         "payment_amount": Decimal("50.00"), "loan_term_in_days": 0},
    ]
    got = {r.application_number: r.monthly_pmt for r in apl.monthly_payment(table(spark, "applications", rows)).collect()}
    assert got == {1: Decimal("108.333333"), 2: Decimal("0"), 3: Decimal("0")}


def test_monthly_payment_rounds_ties_half_up(spark):
    # 1 x 0.01 x 30 / 16 = 0.01875 exactly; at 6 places no tie, so test 7 days:
    # 1 x 0.07 x 30 / 7 = 0.3 exactly, and 3 x 0.01 x 30 / 7 = 0.128571428... -> 0.128571
    rows = [{"application_number": 1, "loan_funded": 1, "loan_number_of_payments": 1,
             "payment_amount": Decimal("0.07"), "loan_term_in_days": 7},
            {"application_number": 2, "loan_funded": 1, "loan_number_of_payments": 3,
             "payment_amount": Decimal("0.01"), "loan_term_in_days": 7},
            {"application_number": 3, "loan_funded": 1, "loan_number_of_payments": 1,
             "payment_amount": Decimal("0.01"), "loan_term_in_days": 64}]
    got = {r.application_number: r.monthly_pmt for r in apl.monthly_payment(table(spark, "applications", rows)).collect()}
    # 0.3 / 64 = 0.0046875 -> 0.004688 (half up at the seventh place)
    assert got == {1: Decimal("0.300000"), 2: Decimal("0.128571"), 3: Decimal("0.004688")}


def test_zero_term_on_a_funded_loan_fails_the_job(spark):
    rows = [{"application_number": 1, "loan_funded": 1, "loan_number_of_payments": 1,
             "payment_amount": Decimal("10.00"), "loan_term_in_days": 0}]
    with pytest.raises(ArithmeticException):
        apl.monthly_payment(table(spark, "applications", rows)).collect()


def test_duplicate_flags_true_false_null_and_missing(spark):
    ts = dt.datetime(2020, 1, 1)
    apps = table(spark, "applications", [
        {"application_number": n, "applicant_transaction_datetime": ts, "state_code": "TX"} for n in (1, 2, 3, 4)
    ])
    flags = table(spark, "duplicate_flags", [
        {"application_number": 1, "duplicate_application_flg": True},
        {"application_number": 2, "duplicate_application_flg": False},
        {"application_number": 3, "duplicate_application_flg": None},
    ])
    got = sorted(r.application_number for r in apl.eligible_rows(apps, flags, DEFAULT_PARAMS, CORE).collect())
    assert got == [2, 4]


def _loan(n, funded_date, **kw):
    base = {"application_number": n, "lms": "LP", "loan_num": n, "loan_funded": 1, "applied": 1,
            "applicant_transaction_datetime": dt.datetime.combine(funded_date, dt.time()),
            "loan_funded_date": funded_date, "loan_contract_date": funded_date, "state_code": "MO",
            "refinance_payoff_flag": 0, "refinance_loan_flag": 0, "customer_type": "New - Lead",
            "previous_customer": "0", "loan_actual_amount": Decimal("100.00"), "loan_term_in_days": 180,
            "effective_apr": Decimal("1.0000")}
    base.update(kw)
    return base


def _base(spark, rows, profile=CORE):
    apps = table(spark, "applications", rows)
    return loan_base_rows(apps, table(spark, "duplicate_flags", []), table(spark, "legacy_loans", []),
                          profile, DEFAULT_PARAMS)


def test_payoff_charge_off_and_refinance_months(spark):
    rows = [
        _loan(1, D(2020, 1, 31), loan_paid_off_date=D(2020, 2, 29)),
        _loan(2, D(2020, 1, 31), loan_paid_off_date=D(2020, 3, 1)),
        _loan(3, D(2020, 1, 15), loan_charge_off_date=D(2020, 2, 1)),
        _loan(4, D(2020, 1, 31), loan_paid_off_date=D(2020, 2, 1), refinance_payoff_flag=1),
    ]
    base = _base(spark, rows)
    payoffs = {r.loan_num: r.trans_month for r in ev.payoff_events(base).collect()}
    charge = {r.loan_num: r.trans_month for r in ev.charge_off_events(base).collect()}
    refi = {r.loan_num: r.trans_month for r in ev.refinance_events(base).collect()}
    assert payoffs == {1: 1, 2: 2}
    assert charge == {3: -1}
    assert refi == {4: 1}


def test_unfunded_application_pads_zero_but_keeps_null_fpd(spark):
    rows = [_loan(1, D(2020, 1, 10), loan_funded=0, first_payment_default=None)]
    base = _base(spark, rows)
    out = cohort.rollup(ev.loan_events(base, CORE), cohort.CORE_KEYS, cohort.CORE_MEASURES).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.total_apps, r.total_loans, r.funding_month, r.trans_month, r.total_fpd_count) == (1, 0, None, None, None)
    assert r.total_paid_off == 0 and r.total_amount_funded == 0


def _snap(loan, date, dpd, bal="100.00", text="Active", sub=9):
    return {"loan_id": loan, "date": date, "loan_status_id": 2, "loan_sub_status_id": sub,
            "loan_status_text": text, "days_past_due": dpd,
            "principal_balance": None if bal is None else Decimal(bal),
            "archived_at": dt.datetime.combine(date, dt.time())}


def _calendar(spark, start=D(2019, 12, 1), end=D(2020, 3, 31)):
    days, d = [], start
    while d <= end:
        days.append({"date": d, "is_business_day": d.weekday() < 5, "next_business_date": None})
        d += dt.timedelta(days=1)
    return table(spark, "business_calendar", days)


def test_receivable_buckets_and_negative_dpd(spark):
    base = _base(spark, [_loan(1, D(2020, 1, 10))])
    me = D(2020, 1, 31)
    snaps = table(spark, "loan_snapshots", [_snap(1, me, d) for d in (-1, 0, 30, 31, 60, 61)])
    r = rcv.receivables_by_loan(base, snaps, _calendar(spark), DEFAULT_PARAMS).collect()
    assert len(r) == 1
    assert (r[0].current_principal, r[0].t30dpd_principal, r[0].t60dpd_principal, r[0].principal) == (
        Decimal("100.00"), Decimal("100.00"), Decimal("200.00"), Decimal("400.00"))


def test_month_ends_sharing_a_month_on_book_add_up(spark):
    base = _base(spark, [_loan(1, D(2019, 12, 31))])
    snaps = table(spark, "loan_snapshots", [_snap(1, d, 0) for d in (D(2019, 12, 31), D(2020, 1, 31), D(2020, 2, 29))])
    got = {r.trans_month: r.total_current
           for r in rcv.receivable_events(base, snaps, _calendar(spark), DEFAULT_PARAMS).collect()}
    assert got == {1: Decimal("100.00"), 2: Decimal("200.00")}


def test_mail_cutoff_and_campaign_pins(spark):
    mail = table(spark, "mailings", [
        {"offer_date": D(2020, 2, 25), "campaign": "DM2002-A", "state": "CA", "mailed": 10},
        {"offer_date": D(2020, 1, 6), "campaign": "EXP-41", "state": "TX", "mailed": 5},
        {"offer_date": D(2020, 1, 6), "campaign": "DarwillTest1", "state": "TX", "mailed": 7},
        {"offer_date": D(2020, 1, 6), "campaign": "darwilltest3", "state": "TX", "mailed": 3},
    ])
    cal = _calendar(spark)
    core = {(r.app_month, r.state_adj): r.total_letters for r in ev.mail_events(mail, cal, DEFAULT_PARAMS, CORE).collect()}
    plus = {(r.app_month, r.state_adj): r.total_letters for r in ev.mail_events(mail, cal, DEFAULT_PARAMS, PLUS).collect()}
    assert core == {(D(2016, 12, 31), "TX"): 5, (D(2020, 1, 31), "TX"): 3}
    assert plus[(D(2020, 3, 31), "Non-CSO")] == 10


def test_as_of_bounds_are_half_open(spark):
    t = DEFAULT_PARAMS.as_of
    df = spark.createDataFrame(
        [(1, t, None, t, None), (2, None, t, None, None), (3, None, None, None, None)],
        "id int, effective_from timestamp_ntz, effective_to timestamp_ntz, "
        "asserted_from timestamp_ntz, asserted_to timestamp_ntz",
    )
    assert sorted(one_col(df.where(current_at(t)), "id")) == [1, 3]


def test_shift_business_days_back_five(spark):
    out = {r.date: r.shifted_date for r in shift_business_days(_calendar(spark), -5).collect()}
    assert out[D(2020, 3, 15)] == D(2020, 3, 9)
    assert out[D(2020, 3, 16)] == D(2020, 3, 9)
    assert out[D(2019, 12, 2)] is None


def test_loc_funding_is_contract_date_and_payment_as_stated(spark):
    row = _loan(1, D(2020, 1, 20), state_code="KS", loan_contract_date=D(2020, 1, 10),
                payment_amount=None, loan_number_of_payments=10)
    r = _base(spark, [row], LOC).collect()[0]
    assert r.funding_date == D(2020, 1, 10)
    assert r.monthly_pmt is None


def test_overlap_pairs_counted_once_across_bins(spark):
    from loanlens.operators.quality import bitemporal_overlaps

    t0 = dt.datetime(2015, 1, 1)

    def draw(i, ef, et, af, at):
        return {"draw_id": 7, "loan_transaction_id": i, "loan_pro_loan_id": 1, "draw_status_id": 2,
                "draw_amount": Decimal("1.00"), "effective_from": ef, "effective_to": et,
                "asserted_from": af, "asserted_to": at}

    y = dt.timedelta(days=365)
    rows = [
        draw(1, t0, None, t0, None),                    # open in both
        draw(2, t0 + 3 * y, None, t0 + y, None),         # overlaps 1
        draw(3, t0, t0 + y, t0, t0 + y),                 # overlaps 1 only (2 asserted from t0 + y)
        draw(3, t0, t0 + y, t0, t0 + y),                 # exact repeat, ignored
        draw(4, t0 + 2 * y, t0 + 3 * y, t0, None),       # overlaps 1; ends where 2 starts
    ]

    class T:
        draws = table(spark, "draws", rows)
        leads = table(spark, "leads", [])
        lead_applications = table(spark, "lead_applications", [])

    out = bitemporal_overlaps(T).collect()
    assert [(r.table_name, r.id, r.versions, r.overlapping_pairs) for r in out] == [("draws", 7, 4, 3)]

    # Rows that differ outside their ranges overlap one another; an empty range meets nothing that starts with it.
    T.draws = table(spark, "draws", [draw(n, t0, None, t0, None) for n in range(4)] + [draw(9, t0, t0, t0, None)])
    out = bitemporal_overlaps(T).collect()
    assert [(r.id, r.versions, r.overlapping_pairs) for r in out] == [(7, 5, 6)]


def test_placeholder_loan_rows_are_summed_per_day(spark):
    base = _base(spark, [_loan(0, D(2020, 1, 10)), _loan(5, D(2020, 1, 10))])
    me = D(2020, 1, 31)
    snaps = table(spark, "loan_snapshots", [_snap(0, me, 0), _snap(0, me, 0), _snap(0, me, 30, bal=None),
                                            _snap(5, me, 0), _snap(5, me, 0)])
    got = {r.loan_num: (r.current_principal, r.t30dpd_principal)
           for r in rcv.receivables_by_loan(base, snaps, _calendar(spark), DEFAULT_PARAMS).collect()}
    assert got == {0: (Decimal("200.00"), Decimal("0.00")), 5: (Decimal("200.00"), Decimal("0.00"))}


def _draw(loan, eff_date, amount="10.00", kind="draw", status=2, **kw):
    t0 = dt.datetime(2019, 1, 1)
    row = {"draw_id": kw.pop("draw_id", 1), "loan_transaction_id": 1, "loan_pro_loan_id": loan,
           "draw_status_id": status, "draw_effective_date": eff_date, "draw_amount": Decimal(amount),
           "product": "LOC", "transaction_type": kind, "effective_from": t0, "asserted_from": t0}
    row.update(kw)
    return row


def test_draw_month_on_book_uses_month_ends_and_unknown_lines_stay(spark):
    from loanlens.operators.draws import draw_events

    base = _base(spark, [_loan(1, D(2020, 1, 10), state_code="KS")], LOC)
    draws = table(spark, "draws", [
        _draw(1, D(2020, 2, 20)),                          # February draw on a January line: month 1
        _draw(99, D(2020, 2, 20), amount="5.00"),          # unknown line
        _draw(1, D(2020, 2, 21), kind="origination"),      # opening draw, not counted
        _draw(1, D(2020, 2, 22), status=1),                # pending, not counted
    ])
    got = {(r.loan_num, r.app_month, r.trans_month, r.product, r.loan_type): r.subsequent_draws
           for r in draw_events(draws, base, DEFAULT_PARAMS).collect()}
    assert got == {
        (1, D(2020, 1, 31), 1, "LOC", "draw"): Decimal("10.00"),
        (99, None, None, "LOC", "draw"): Decimal("5.00"),
    }


def _platform_app(loan_id, **kw):
    row = {"application_id": loan_id, "loan_id": loan_id, "application_datetime": dt.datetime(2019, 6, 1),
           "previous_customer": "0", "state": "TX", "source": "Web", "applied": 1, "loan_funded": 1,
           "first_payment_default": 0, "loan_funded_date": D(2019, 6, 1), "loan_paid_off_date": None,
           "first_payment_date": D(2019, 7, 1), "loan_actual_amount": Decimal("500.00"),
           "payment_amount": Decimal("50.00"), "loan_apr": Decimal("1.5000"), "loan_term_in_days": 180}
    row.update(kw)
    return row


def test_lead_scored_twice_counts_twice_in_the_funnel(spark):
    from loanlens.operators.leads import lead_funnel_monthly

    t0 = dt.datetime(2019, 3, 5)
    lead = {"lead_id": 7, "lead_uuid": "u7", "lead_provider": 1, "lead_created_at": t0,
            "price_point": Decimal("10.00"), "purchase_decision": "Purchased", "purchase_date": t0,
            "lead_status": "Accepted", "effective_from": t0, "asserted_from": t0,
            "parsed": {"state": "TX"}, "activity": None, "url_events": [], "underwriting_runs": [11, 12]}
    rejected = dict(lead, lead_id=8, lead_uuid="u8", purchase_decision="Rejected", purchase_date=None,
                    reject_reason="Cool Off", underwriting_runs=[])
    link = {"lead_id": 7, "application_number": 70, "effective_from": t0, "asserted_from": t0}
    apps = table(spark, "applications", [{"application_number": 70, "applicant_transaction_datetime": t0,
                                           "loan_funded": 1, "first_payment_due": 1}])
    out = lead_funnel_monthly(table(spark, "leads", [lead, rejected]), table(spark, "lead_applications", [link]),
                              apps, DEFAULT_PARAMS).collect()
    assert [(r.lead_created_month, r.valid_looks, r.purchased, r.funded_count, r.loans_due) for r in out] == [
        (D(2019, 3, 31), 2, 2, 2, 2)]


def test_retention_keeps_repeats_refinances_and_unfunded_payoffs(spark):
    from loanlens.operators.retention import report_retention

    paid = D(2019, 5, 10)
    payoff = {"lms": "LP", "state_code": "MO", "previous_customer": "1", "loan_paid_off_date": paid,
              "loan_funded_date": D(2019, 1, 10), "loan_funded": 1, "refinance_payoff_flag": 1,
              "applicant_transaction_datetime": dt.datetime(2019, 1, 10)}
    apps = table(spark, "applications", [
        {**payoff, "application_number": 1, "loan_num": 1},
        {**payoff, "application_number": 1, "loan_num": 1},                  # exact repeat counts again
        {**payoff, "application_number": 2, "loan_num": 2, "loan_funded": 0},  # unfunded: NULL month
        {"application_number": 3, "lms": "LP", "loan_num": 3, "loan_funded": 1, "refinance_loan_flag": 0,
         "loan_funded_date": D(2019, 5, 20), "previous_customer": "2",
         "applicant_transaction_datetime": dt.datetime(2019, 5, 20)},
    ])
    links = table(spark, "retention_links", [
        {"lms": "LP", "loan_num": 1, "retention_lms": "LP", "retention_loan_num": 3},
        {"lms": "LP", "loan_num": 2, "retention_lms": None, "retention_loan_num": None},
    ])
    got = sorted((r.paid_month, r.cust_type, r.retention_month, r.total_paid_off, r.total_retention, r.max_month)
                 for r in report_retention(apps, links, DEFAULT_PARAMS).collect()
                 if r.paid_month is not None) + [
        (r.cust_type, r.total_paid_off) for r in report_retention(apps, links, DEFAULT_PARAMS).collect()
        if r.paid_month is None]
    assert got == [(D(2019, 5, 31), "Previous", 1, 2, 2, 10), ("Previous", 1)]


def test_report_date_limits_applications_but_not_outcome_dates(spark):
    rows = [
        _loan(1, D(2020, 1, 31), loan_paid_off_date=D(2020, 3, 20)),           # payoff after the report date
        _loan(2, D(2020, 1, 31), applicant_transaction_datetime=dt.datetime(2020, 3, 1)),  # applied too late
    ]
    base = _base(spark, rows)
    assert sorted(r.application_number for r in base.collect()) == [1]
    assert [(r.loan_num, r.trans_month) for r in ev.payoff_events(base).collect()] == [(1, 2)]


def test_plus_profile_segments_and_truncated_terms(spark):
    rows = [
        _loan(1, D(2020, 1, 10), state_code="CA", previous_customer="1", customer_type=None,
              loan_term_in_days=195, refinance_payoff_flag=1, loan_paid_off_date=D(2020, 2, 10)),
        _loan(2, D(2020, 1, 10), state_code="CA", previous_customer="2", customer_type="Walk"),
    ]
    base = {r.application_number: r for r in _base(spark, rows, PLUS).collect()}
    assert (base[1].cust_type, base[1].source, base[1].state_adj) == ("VIP", None, "Non-CSO")
    assert base[1].paid_off_date == D(2020, 2, 10)            # no refinance split in Plus
    assert (base[2].cust_type, base[2].source) == ("Returning", "lk")
    terms = {r.trans_month: r.loan_term_months
             for r in ev.origination_events(_base(spark, rows[:1], PLUS), PLUS).collect()}
    assert terms == {1: 6}                                      # 195 days truncate to 6 months


def test_duplicate_flags_with_opposite_rows_keep_the_application_once(spark):
    ts = dt.datetime(2020, 1, 1)
    apps = table(spark, "applications", [
        {"application_number": n, "applicant_transaction_datetime": ts, "state_code": "TX"} for n in (1, 2)
    ])
    flags = table(spark, "duplicate_flags", [
        {"application_number": 1, "duplicate_application_flg": True},
        {"application_number": 1, "duplicate_application_flg": False},
        {"application_number": 2, "duplicate_application_flg": None},
        {"application_number": 2, "duplicate_application_flg": False},
    ])
    got = sorted(r.application_number for r in apl.eligible_rows(apps, flags, DEFAULT_PARAMS, CORE).collect())
    assert got == [1, 2]


def test_retention_backfill_takes_each_month_its_own_window(spark, small_dir):
    from loanlens import jobs
    from loanlens.config import RunParams

    assert RunParams().payoffs_to == dt.date(2019, 12, 31)
    assert RunParams(report_date=dt.date(2020, 1, 31)).payoffs_to == dt.date(2019, 11, 30)
    found = jobs.retention_report_backfill(spark, small_dir).cache()
    dates = {r[0] for r in found.select("report_date").distinct().collect()}
    assert len(dates) > 5 and all(dt.date(2019, 2, 28) <= d and (d + dt.timedelta(days=1)).day == 1 for d in dates)
    last = found.where("report_date = DATE '2020-02-29'").drop("report_date")
    assert sorted(last.collect(), key=repr) == sorted(jobs.report_retention(spark, small_dir).collect(), key=repr)
    assert found.where("paid_month > last_day(add_months(report_date, -2))").count() == 0
