"""Member-month attribution: assignment, cohort and risk score per person-month.

The member spine (person x data source x month) is the large input. Work is
keyed by person: rows are dealt out by id once (an id with a large share of all
rows by month as well, as one task could not hold it) and by person once, and every
aggregate and join that follows finds a person's months together. Months of one
person also compress well side by side. What a row only has from its list (name
and years) is looked up in a small table of lists, not carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acoflow.functions.cohorts import COHORTS, flag_cohort
from acoflow.functions.parsing import four_digit_year, plain_decimal

SCORE_COLUMNS = [("esrd_score", "esrd"), ("dis_score", "disabled"), ("agdu_score", "aged_dual"),
                 ("agnd_score", "aged_non_dual")]
MONTHS = [f"{m:02d}" for m in range(1, 13)]

SOURCE_DIRECT = "direct"
SOURCE_CLAIMS = "cclf_beneficiary_xref"
SOURCE_EXCLUSION = "excluded_beneficiary_mbi_xref"


def known_persons(member_months: DataFrame) -> DataFrame:
    return member_months.select("person_id").distinct()


def resolve_identifiers(ids: DataFrame, persons: DataFrame, claims_xref: DataFrame,
                        exclusion_xref: DataFrame) -> DataFrame:
    """Each distinct bene_mbi_id with the known person it belongs to, if any."""
    keys = ids.select("bene_mbi_id").filter(F.col("bene_mbi_id").isNotNull()).distinct()
    return with_person(keys, persons, claims_xref, exclusion_xref)


def crosswalks(persons: DataFrame, claims_xref: DataFrame, exclusion_xref: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The known person that each crosswalk gives for an id, as `_claims` and `_excl`."""
    known = persons.select(F.col("person_id").alias("_p"))
    claims = (claims_xref.filter(F.col("prvs_num").isNotNull() & F.col("crnt_num").isNotNull())
              .join(known, F.col("crnt_num") == F.col("_p"), "left_semi")
              .groupBy(F.col("prvs_num").alias("bene_mbi_id")).agg(F.max("crnt_num").alias("_claims")))
    newest = (exclusion_xref.filter(F.col("previous_bene_mbi").isNotNull() & F.col("current_bene_mbi").isNotNull())
              .groupBy(F.col("previous_bene_mbi").alias("bene_mbi_id"))
              .agg(F.max(F.struct("performance_year", "report_month", "file_date", "file_path",
                                  "current_bene_mbi")).alias("_x"))
              .select("bene_mbi_id", F.col("_x.current_bene_mbi").alias("_excl")))
    excl = newest.join(known, F.col("_excl") == F.col("_p"), "left_semi")
    return claims, excl


def with_person(rows: DataFrame, persons: DataFrame, claims_xref: DataFrame, exclusion_xref: DataFrame) -> DataFrame:
    """`rows` with the known person behind bene_mbi_id and how they were found, one hop only.

    Directly when the id is a person; else through the claims crosswalk;
    else through the newest exclusion-crosswalk mapping of that id. A target
    that is not a known person resolves nothing.
    """
    claims, excl = crosswalks(persons, claims_xref, exclusion_xref)
    direct = persons.select(F.col("person_id").alias("bene_mbi_id"), F.col("person_id").alias("_direct"))
    out = (rows.join(direct, "bene_mbi_id", "left")
           .join(claims, "bene_mbi_id", "left").join(excl, "bene_mbi_id", "left"))
    return out.select(
        *rows.columns, F.coalesce("_direct", "_claims", "_excl").alias("person_id"),
        F.when(F.col("_direct").isNotNull(), F.lit(SOURCE_DIRECT))
        .when(F.col("_claims").isNotNull(), F.lit(SOURCE_CLAIMS))
        .when(F.col("_excl").isNotNull(), F.lit(SOURCE_EXCLUSION)).alias("mbi_crosswalk_source"))


def _year_after(name: Column, token: str, width: int) -> Column:
    pos = F.instr(name, token)
    return F.when(pos > 0, four_digit_year(F.substring(name, pos + len(token), width) if width == 4
                                           else F.concat(F.lit("20"), F.substring(name, pos + len(token), width))))


def monthly_score(month_text: Column, prefix: str = "bene_rsk_r_scre_") -> Column:
    """The score column of the calendar month in characters 5-6 of a YYYYMM text."""
    mm = F.substring(month_text, 5, 2)
    out = None
    for m in MONTHS:
        out = F.when(mm == m, F.col(prefix + m)) if out is None else out.when(mm == m, F.col(prefix + m))
    return out


def list_years() -> dict[str, Column]:
    """Package year and reported year of an assignment list, from file_name."""
    fn = F.col("file_name")
    aalr, qalr = F.instr(fn, ".AALR.Y"), F.instr(fn, ".QALR.")
    delivery_year = _year_after(fn, ".D", 2)
    file_report_year = (F.when(aalr > 0, four_digit_year(F.substring(fn, aalr + 7, 4)))
                        .when(qalr > 0, four_digit_year(F.substring(fn, qalr + 6, 4))))
    return {"delivery_year": delivery_year, "file_report_year": file_report_year,
            "report_year": F.coalesce(file_report_year, delivery_year)}


def delivered_lists(decoded: DataFrame) -> DataFrame:
    """One row per assignment list and file date: its place by date and name, and the years of its name.

    Names are gathered first, so that years are parsed once per list and not once per row.
    """
    lists = F.sort_array(F.collect_list(F.struct("file_date", "file_name")))  # a set would take up every row, not each list
    return (decoded.select("file_name", "file_date").distinct().agg(lists.alias("lists"))
            .select(F.posexplode("lists").alias("place", "list")).select("place", "list.*").withColumns(list_years()))


def decode_assignments(assignments: DataFrame, with_scores: bool = False) -> DataFrame:
    """Assignment rows decoded: cohorts, scores, package year and reported year; `with_scores` keeps all score columns."""
    score_type = None
    for col, cohort in SCORE_COLUMNS:
        score_type = (F.when(F.col(col).isNotNull(), F.lit(cohort)) if score_type is None
                      else score_type.when(F.col(col).isNotNull(), F.lit(cohort)))
    return (assignments.filter(F.col("current_bene_mbi_id").isNotNull())
            .select(F.col("current_bene_mbi_id").alias("bene_mbi_id"),
                    F.col("bene_member_month").alias("year_month"), "file_name", "file_date",
                    flag_cohort("enroll_flag").alias("flag_type"), score_type.alias("score_column_type"),
                    F.coalesce(*[F.col(c) for c, _ in SCORE_COLUMNS]).alias("type_score"),
                    monthly_score(F.col("bene_member_month")).alias("monthly_score"), "new_enrollee",
                    *(year.alias(name) for name, year in list_years().items()),
                    "enroll_flag", *(TIE_COLUMNS[1:] if with_scores else [])))


DECODED_COLUMNS = ["bene_mbi_id", "year_month", "file_name", "file_date", "flag_type", "score_column_type",
                   "type_score", "monthly_score", "new_enrollee", "delivery_year", "file_report_year",
                   "report_year"]


def pin_deliveries(decoded: DataFrame) -> DataFrame:
    """The earliest package reporting each year. One row per reported year."""
    return (delivered_lists(decoded).filter(F.col("report_year").isNotNull() & F.col("delivery_year").isNotNull())
            .groupBy("report_year").agg(F.min("delivery_year").alias("pinned_delivery_year")))


def pinned_lists(decoded: DataFrame, pins: DataFrame) -> DataFrame:
    """The delivered lists, with the year whose months they are pinned for, if any."""
    p = pins.select("report_year", F.col("pinned_delivery_year").alias("delivery_year"),
                    F.lpad(F.col("report_year").cast("string"), 4, "0").alias("pinned_year"))
    return delivered_lists(decoded).join(F.broadcast(p), ["report_year", "delivery_year"], "left").select(
        "place", "file_name", "file_date", "report_year", "delivery_year", "pinned_year")


TIE_COLUMNS = ["enroll_flag", *(c for c, _ in SCORE_COLUMNS), *(f"bene_rsk_r_scre_{m}" for m in MONTHS)]


_COHORT_ORDER = sorted(COHORTS)


def cohort_place(c: str) -> Column:
    """Place of a cohort in alphabetical order, from 1 on; small numbers are dealt out and compared faster than names."""
    return F.coalesce(*(F.when(F.col(c) == cohort, F.lit(i)) for i, cohort in enumerate(_COHORT_ORDER, 1)))


def cohort_at(place: str) -> Column:
    return F.coalesce(*(F.when(F.col(place) == i, F.lit(cohort)) for i, cohort in enumerate(_COHORT_ORDER, 1)))


def dealt_by_id(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """`rows` with the months of an id in one partition, but those of very frequent ids in several, told by `apart`.

    Frequent are those with a hundredth of all `ids` or more, and perhaps a few others; a hundred at most.
    """
    often = (ids.stat.freqItems(["bene_mbi_id"], 0.01)
             .select(F.explode("bene_mbi_id_freqItems").alias("bene_mbi_id"), F.lit(True).alias("_often")))
    return (rows.join(F.broadcast(often), "bene_mbi_id", "left")
            .withColumn("apart", F.when(F.col("_often"), F.col("year_month"))).drop("_often").repartition("bene_mbi_id", "apart"))


def lowest_first(columns: list[str]) -> Column:
    """A struct whose maximum is the row with the lowest values, column by column, missing ones last."""
    return F.struct(*((-F.col(c)).alias(c) for c in columns))


def assigned_months(decoded: DataFrame, pins: DataFrame, persons: DataFrame, claims_xref: DataFrame,
                    exclusion_xref: DataFrame, settle_ties: bool = False) -> DataFrame:
    """One winning assignment row per (person, month).

    Order: pinned first, newest file date (undated last), direct match first,
    file name desc, id desc. Rows of ids that resolve to nobody are dropped.
    First reduced per (id, month), where the direct-match flag and the id are
    constant, then per (person, month) after the id is resolved. Lists are
    compared by their place in the order of date and name.

    Rows of one id, month and file may tie. With `settle_ties` the lowest flag and then
    the lowest scores win, for which `decoded` needs those columns (see TIE_COLUMNS). The
    scores of single months count where a row has no cohort's score, which they stand in for.
    """
    # As many as there are delivered lists.
    lists = F.broadcast(pinned_lists(decoded, pins))
    at = lists.select("place", "pinned_year", F.col("file_name").alias("_name"), F.col("file_date").alias("_date"))
    rows = decoded.join(at, F.col("file_name").eqNullSafe(F.col("_name")) & F.col("file_date").eqNullSafe(F.col("_date")))
    pinned = F.coalesce(F.col("pinned_year") == F.substring("year_month", 1, 4), F.lit(False)).alias("is_pinned")
    tie = []
    if settle_ties:
        months = TIE_COLUMNS[len(SCORE_COLUMNS) + 1:]
        rows = rows.withColumns({c: F.when(F.col("type_score").isNull(), F.col(c)) for c in months})
        tie = [lowest_first(TIE_COLUMNS).alias("tie")]
    payload = [cohort_place("flag_type").alias("flag_place"), cohort_place("score_column_type").alias("score_place"),
               "type_score", "monthly_score", "new_enrollee", "enroll_flag"]
    kept = ["place", "flag_place", "score_place", "type_score", "monthly_score", "new_enrollee", "enroll_flag"]
    per_id = (dealt_by_id(rows.select("bene_mbi_id", "year_month", F.struct(pinned, "place", *tie, *payload).alias("row")), decoded)
              .groupBy("bene_mbi_id", "apart", "year_month").agg(F.max("row").alias("_w"))
              .select("bene_mbi_id", "year_month", "_w.is_pinned", *(f"_w.{c}" for c in kept)))
    # An id that is no person is looked up in the small crosswalks; whether a person is known is asked once rows are dealt out by person.
    known = persons.select(F.col("person_id").alias("bene_mbi_id"))
    claims, excl = (x.join(known, "bene_mbi_id", "left_anti") for x in crosswalks(persons, claims_xref, exclusion_xref))
    source = (F.when(F.col("_claims").isNotNull(), SOURCE_CLAIMS).when(F.col("_excl").isNotNull(), SOURCE_EXCLUSION)
              .otherwise(SOURCE_DIRECT).alias("mbi_crosswalk_source"))
    direct = F.coalesce("_claims", "_excl").isNull().alias("direct")
    dates = lists.select("place", F.dense_rank().over(Window.orderBy(F.col("file_date").asc_nulls_first())).alias("date_place"))
    best = (per_id.join(claims, "bene_mbi_id", "left").join(excl, "bene_mbi_id", "left").join(F.broadcast(dates), "place")
            .select(F.coalesce("_claims", "_excl", "bene_mbi_id").alias("person_id"), "year_month",
                    F.struct("is_pinned", "date_place", direct, "place", "bene_mbi_id", source, *kept[1:]).alias("row"))
            .repartition("person_id").groupBy("person_id", "year_month").agg(F.max("row").alias("_w"))
            .select("person_id", "year_month", F.col("_w.is_pinned").alias("is_assigned"),
                    *(f"_w.{c}" for c in ("bene_mbi_id", "mbi_crosswalk_source", *kept)))
            .join(persons, "person_id", "left_semi"))
    return (best.withColumns({"flag_type": cohort_at("flag_place"), "score_column_type": cohort_at("score_place")})
            .join(lists.drop("pinned_year"), "place").drop("place", "flag_place", "score_place"))


ASSIGNED_COLUMNS = ["person_id", "year_month", "is_assigned", "flag_type", "score_column_type", "type_score",
                    "monthly_score", "new_enrollee", "bene_mbi_id", "mbi_crosswalk_source", "file_name", "file_date"]


def spine(member_months: DataFrame) -> DataFrame:
    """Distinct (person, data source, month) of the member spine, dealt out by person."""
    return member_months.select("person_id", "data_source", "year_month").repartition("person_id").distinct()


SPAN_COLUMNS = ["enrollment_start_date", "enrollment_end_date", "medicare_status_code",
                "original_reason_entitlement_code", "dual_status_code"]
DUAL_CODES = ["01", "02", "04", "08"]


def with_cohort(spans: DataFrame) -> DataFrame:
    """`spans` with dual status and cohort from Medicare status, entitlement and dual codes."""
    code = F.trim("dual_status_code")
    frac = plain_decimal(code)
    is_dual = F.coalesce(code.isin(*DUAL_CODES) | ((frac >= 0.5) & (frac <= 1)), F.lit(False))
    status = F.col("medicare_status_code")
    orec = F.col("original_reason_entitlement_code")
    dual_or_not = F.when(F.col("is_dual"), "aged_dual").otherwise("aged_non_dual")
    cohort = (F.when(status.isin("11", "21", "31"), "esrd").when(status == "20", "disabled")
              .when(status == "10", dual_or_not).when(orec.isin("2", "3"), "esrd").when(orec == "1", "disabled")
              .otherwise(dual_or_not))
    return spans.withColumn("is_dual", is_dual).withColumn("eligibility_type", cohort)


def with_span(spine_rows: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Every spine row with `span`, the eligibility span covering its month and its cohort; one chosen when spans overlap.

    Latest start first, then latest end with open spans last, then the three
    codes ascending with NULLs last. Spans per person are few, so they are put in
    this order once, and each month takes the first that covers it. Months with no
    span, or a malformed month, have NULL.
    """
    ym = F.col("year_month")
    ok = ym.rlike(r"\A[0-9]{6}\z") & (ym >= "0001")
    start = F.when(ok, F.concat_ws("-", F.substring(ym, 1, 4), F.substring(ym, 5, 2), F.lit("01")).try_cast("date"))
    order = [-F.unix_date("enrollment_start_date"), F.col("enrollment_end_date").isNull(), -F.unix_date("enrollment_end_date")]
    order += [x for c in SPAN_COLUMNS[2:] for x in (F.col(c).isNull(), F.col(c))]
    span = F.struct(*(x.alias(f"o{i}") for i, x in enumerate(order)), *SPAN_COLUMNS, "is_dual", "eligibility_type")
    spans = (with_cohort(eligibility.dropna(subset=["person_id", "data_source", "enrollment_start_date"]))
             .select("person_id", "data_source", span.alias("span")).repartition("person_id")
             .groupBy("person_id", "data_source").agg(F.sort_array(F.collect_list("span")).alias("spans")))
    months = (spine_rows.join(spans, ["person_id", "data_source"], "left")
              .withColumn("_m0", start).withColumn("_m1", F.last_day("_m0")))
    covering = F.filter("spans", lambda s: (s.enrollment_start_date <= F.col("_m1"))
                        & (s.enrollment_end_date.isNull() | (s.enrollment_end_date >= F.col("_m0"))))
    return months.select(*spine_rows.columns, F.get(covering, F.lit(0)).alias("span"))


def covering_spans(spine_rows: DataFrame, eligibility: DataFrame) -> DataFrame:
    """The eligibility span covering each spine month (see with_span). Months without one have no row."""
    return (with_span(spine_rows, eligibility).filter(F.col("span").isNotNull())
            .select("person_id", "data_source", "year_month", *(f"span.{c}" for c in SPAN_COLUMNS)))


def eligibility_cohorts(spans: DataFrame) -> DataFrame:
    """Dual status and cohort of each covered month."""
    return with_cohort(spans).select("person_id", "data_source", "year_month", "is_dual", "eligibility_type")


def member_month_risk(spine_rows: DataFrame, assigned: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Every distinct spine row with assignment, cohort, risk score and their sources."""
    return attributed_months(spine_rows.join(cohorts, ["person_id", "year_month", "data_source"], "left"), assigned)


def attributed_months(typed: DataFrame, assigned: DataFrame) -> DataFrame:
    """The same for spine rows that have their `eligibility_type`."""
    a = assigned.select("person_id", "year_month", "is_assigned", "flag_type", "score_column_type", "type_score",
                        "monthly_score", "new_enrollee", "bene_mbi_id", "mbi_crosswalk_source", "file_name",
                        "report_year", "delivery_year", "enroll_flag")
    j = typed.join(a, ["person_id", "year_month"], "left")
    pinned = F.coalesce(F.col("is_assigned"), F.lit(False))

    def if_pinned(c):
        return F.when(pinned, F.col(c))

    score_type = if_pinned("score_column_type")
    type_score, month_score = if_pinned("type_score"), if_pinned("monthly_score")
    nul = F.lit(None).cast("string")
    return j.select(
        "person_id", "data_source", "year_month", pinned.alias("is_assigned"),
        F.when(pinned & (F.col("new_enrollee") == 1), True).when(pinned & (F.col("new_enrollee") == 0), False)
        .alias("is_new_enrollee"),
        F.coalesce(F.col("flag_type"), score_type, F.col("eligibility_type")).alias("enrollment_type"),
        F.when(F.col("flag_type").isNotNull(), "assignment_list_enroll_flag")
        .when(score_type.isNotNull(), "assignment_list_score_column")
        .when(F.col("eligibility_type").isNotNull(), "eligibility_codes").otherwise(nul).alias("enrollment_type_source"),
        F.coalesce(type_score, month_score).alias("risk_score"),
        F.when(type_score.isNotNull(), "assignment_list_type_score")
        .when(month_score.isNotNull(), "assignment_list_monthly_score").otherwise(nul).alias("risk_score_source"),
        if_pinned("mbi_crosswalk_source").alias("mbi_crosswalk_source"), if_pinned("file_name").alias("file_name"),
        if_pinned("bene_mbi_id").alias("bene_mbi_id"), if_pinned("report_year").alias("report_year"),
        if_pinned("delivery_year").alias("delivery_year"), if_pinned("enroll_flag").alias("enroll_flag"))


MEMBER_RISK_COLUMNS = ["person_id", "data_source", "year_month", "is_assigned", "is_new_enrollee", "enrollment_type",
                       "enrollment_type_source", "risk_score", "risk_score_source", "mbi_crosswalk_source", "file_name"]


def scored_months(member_risk: DataFrame) -> DataFrame:
    """Assigned member months with a cohort and a score, and their year."""
    return (member_risk.filter(F.col("is_assigned") & F.col("enrollment_type").isin(*COHORTS)
                               & F.col("risk_score").isNotNull())
            .withColumn("year", F.substring("year_month", 1, 4).try_cast("int")))


def cohort_scores(member_risk: DataFrame) -> DataFrame:
    """Number and sum of the scores of scored_months per year, cohort, month and source of the score.

    These are few rows, from which means and score bases follow without going through the members' rows again.
    """
    return (scored_months(member_risk).groupBy("year", "enrollment_type", "year_month", "risk_score_source")
            .agg(F.count(F.lit(1)).alias("member_months"), F.sum("risk_score").alias("total_score")))


def mean_scores(scores: DataFrame) -> DataFrame:
    """Count and mean score per year and cohort, from cohort_scores."""
    months = F.sum("member_months")
    return (scores.groupBy("year", "enrollment_type")
            .agg(months.alias("member_months"), (F.sum("total_score") / months).alias("mean_risk_score"),
                 F.min("year_month").alias("min_year_month"), F.max("year_month").alias("max_year_month")))


def cohort_risk_means(member_risk: DataFrame) -> DataFrame:
    """Count and mean score of assigned, scored, typed months per year and cohort."""
    return mean_scores(cohort_scores(member_risk))
