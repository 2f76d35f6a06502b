"""Member warehouse: enriched members, the daily profile, payment history and reports.

The day's members are left-joined, on id and site, to every registration,
their ad, the registration's website, every payment and the payment's VIP
level.  ``member_enriched`` returns that product as is.

The profile collapses it to one row per member without building the product:
members (with ad), registrations (with website) and payments (with level)
are each aggregated per (uid, dn) and joined once.  Because the three sides
are independent, every aggregate over the product follows from the sides:

* a sum over the product is the payment sum times the row counts of the
  other two sides (repeated registrations multiply totals, as in the source);
* max/min of level fields are those of the payment side;
* the first row under the order (reg_createtime, vip_id, remaining columns),
  NULLs last, takes each side's first row under that side's part of the order.

All three inputs are partitioned once by (uid, dn); the ad, website and level tables
are joined plainly, and Spark sends small ones to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake import DEFAULT_DAY
from tutorlake.functions.numeric import format_business_day
from tutorlake.operators.history import OPEN_END, append_versions, backfill, merge_day, version_on
from tutorlake.operators.ordering import first_row, last_row, picked
from tutorlake.operators.ranking import row_number_top_k
from tutorlake.plans.warehouse import Warehouse
from tutorlake.sources.ingest import clean_table
from tutorlake.sources.tables import replace_slice

KEY = ["uid", "dn"]

PROFILE_COLUMNS = [
    "uid", "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel", "password", "paymoney",
    "phone", "qq", "register", "regupdatetime", "unitname", "userip", "zipcode", "appkey", "appregurl",
    "bdp_uuid", "reg_createtime", "domain", "isranreg", "regsource", "regsourcename", "adname", "siteid",
    "sitename", "siteurl", "site_delete", "site_createtime", "site_creator", "vip_id", "vip_level",
    "vip_start_time", "vip_end_time", "vip_last_modify_time", "vip_max_free", "vip_min_free",
    "vip_next_level", "vip_operator", "dt", "dn",
]
MEMBER_SIDE = ["uid", "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel", "password",
               "phone", "qq", "register", "regupdatetime", "unitname", "userip", "zipcode", "adname", "dt", "dn"]
REG_SIDE = ["reg_createtime", "appkey", "appregurl", "bdp_uuid", "domain", "isranreg", "regsource",
            "regsourcename", "siteid", "sitename", "siteurl", "site_delete", "site_createtime", "site_creator"]
PAY_SIDE = ["vip_id", "paymoney", "vip_level", "vip_start_time", "vip_end_time", "vip_last_modify_time",
            "vip_max_free", "vip_min_free", "vip_next_level", "vip_operator"]


class MemberInputs:
    """Cleaned member-side tables; members restricted to one day."""

    def __init__(self, members: DataFrame, registrations: DataFrame, payments: DataFrame,
                 ads: DataFrame, websites: DataFrame, levels: DataFrame):
        self.members = members
        self.registrations = registrations
        self.payments = payments
        self.ads = ads
        self.websites = websites
        self.levels = levels

    @classmethod
    def load(cls, spark: SparkSession, root: str, day: str) -> "MemberInputs":
        return cls(clean_table(spark, root, "member", day), clean_table(spark, root, "registration"),
                   clean_table(spark, root, "member_payment"), clean_table(spark, root, "ad"),
                   clean_table(spark, root, "website"), clean_table(spark, root, "vip_level"))

    # each side with its small dimension, columns renamed to the profile's names
    def member_side(self) -> DataFrame:
        ads = self.ads.select(F.col("adid").alias("_adid"), "adname", F.col("dn").alias("_adn"))
        m = self.members
        return (m.join(ads, (m.ad_id == ads._adid) & (m.dn == ads._adn), "left")
                .select(*[c for c in MEMBER_SIDE]))

    def registration_side(self, site_id_from_registration: bool = False) -> DataFrame:
        w = self.websites.select(
            F.col("siteid").alias("_siteid"), "sitename", "siteurl", F.col("delete").alias("site_delete"),
            F.col("createtime").alias("site_createtime"), F.col("creator").alias("site_creator"),
            F.col("dn").alias("_wdn"))
        r = self.registrations
        joined = r.join(w, (r.websiteid == w._siteid) & (r.dn == w._wdn), "left")
        siteid = F.col("websiteid") if site_id_from_registration else F.col("_siteid")
        return joined.select("uid", "dn", F.col("createtime").alias("reg_createtime"), "appkey", "appregurl",
                             "bdp_uuid", "domain", "isranreg", "regsource", "regsourcename",
                             siteid.alias("siteid"), "sitename", "siteurl", "site_delete", "site_createtime",
                             "site_creator")

    def payment_side(self, vip_id_from_payment: bool = False) -> DataFrame:
        lv = self.levels.select(
            F.col("vip_id").alias("_vip_id"), "vip_level", F.col("start_time").alias("vip_start_time"),
            F.col("end_time").alias("vip_end_time"), F.col("last_modify_time").alias("vip_last_modify_time"),
            F.col("max_free").alias("vip_max_free"), F.col("min_free").alias("vip_min_free"),
            F.col("next_level").alias("vip_next_level"), F.col("operator").alias("vip_operator"),
            F.col("dn").alias("_ldn"))
        p = self.payments
        joined = p.join(lv, (p.vip_id == lv._vip_id) & (p.dn == lv._ldn), "left")
        vip_id = F.col("vip_id") if vip_id_from_payment else F.col("_vip_id")
        return joined.select("uid", "dn", vip_id.alias("vip_id"), "paymoney", "vip_level", "vip_start_time",
                             "vip_end_time", "vip_last_modify_time", "vip_max_free", "vip_min_free",
                             "vip_next_level", "vip_operator")


def enriched_members(inp: MemberInputs) -> DataFrame:
    """The day's members with every matching registration, ad, website, payment and level."""
    m = inp.member_side().alias("m")
    r = inp.registration_side().alias("r")
    p = inp.payment_side().alias("p")
    joined = (m.join(r, (F.col("m.uid") == F.col("r.uid")) & (F.col("m.dn") == F.col("r.dn")), "left")
              .join(p, (F.col("m.uid") == F.col("p.uid")) & (F.col("m.dn") == F.col("p.dn")), "left"))
    cols = []
    for c in PROFILE_COLUMNS:
        side = "m" if c in MEMBER_SIDE else ("r" if c in REG_SIDE else "p")
        cols.append(F.col(f"{side}.{c}"))
    return joined.select(*cols)


def _profile(inp: MemberInputs, zero_filled: bool) -> DataFrame:
    m_side = inp.member_side()
    r_side = inp.registration_side(site_id_from_registration=zero_filled)
    p_side = inp.payment_side(vip_id_from_payment=zero_filled)

    members = m_side.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_mn"),
                                       first_row(MEMBER_SIDE, MEMBER_SIDE, "_mf"))
    regs = r_side.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_rn"), first_row(REG_SIDE, REG_SIDE, "_rf"))
    pay_aggs = [
        F.count(F.lit(1)).alias("_pn"),
        F.sum(F.col("paymoney").try_cast("decimal(20,4)")).alias("_psum"),
        F.max("vip_level").alias("_vip_level"), F.min("vip_start_time").alias("_vip_start_time"),
        F.max("vip_end_time").alias("_vip_end_time"), first_row(PAY_SIDE, PAY_SIDE, "_pf"),
    ]
    if zero_filled:
        pay_aggs.append(last_row(PAY_SIDE, PAY_SIDE, "_pl"))
    else:
        pay_aggs += [F.max("vip_last_modify_time").alias("_vip_last_modify_time"),
                     F.max("vip_next_level").alias("_vip_next_level")]
    pays = p_side.groupBy(*KEY).agg(*pay_aggs)

    joined = members.join(regs, KEY, "left").join(pays, KEY, "left")
    fanout = F.col("_mn") * F.coalesce(F.col("_rn"), F.lit(1))
    total = (F.col("_psum") * fanout).try_cast("decimal(20,4)")
    if zero_filled:
        total = F.when(F.col("_pn").isNull(), F.lit(0).cast("decimal(20,4)")).otherwise(total)
    special = {
        "paymoney": total,
        "vip_level": F.col("_vip_level"),
        "vip_start_time": F.col("_vip_start_time"),
        "vip_end_time": F.col("_vip_end_time"),
        "vip_last_modify_time": picked("_pl", "vip_last_modify_time") if zero_filled else F.col("_vip_last_modify_time"),
        "vip_next_level": picked("_pf", "vip_next_level") if zero_filled else F.col("_vip_next_level"),
    }
    cols = []
    for c in PROFILE_COLUMNS:
        if c in special:
            expr = special[c]
        elif c in ("uid", "dn"):
            expr = F.col(c)
        elif c in MEMBER_SIDE:
            expr = picked("_mf", c)
        elif c in REG_SIDE:
            expr = picked("_rf", c)
        else:
            expr = picked("_pf", c)
        cols.append(expr.alias(c))
    return joined.select(*cols)


def member_profile_table(inp: MemberInputs) -> DataFrame:
    """One row per (uid, dn) of the day's members with summed payments and VIP facts."""
    return _profile(inp, zero_filled=False)


def member_profile_zero_filled_table(inp: MemberInputs) -> DataFrame:
    """Profile variant: non-payers get 0, site and level ids survive unmatched,
    last modification time from the last joined row and next level from the first."""
    return _profile(inp, zero_filled=True)


def count_by(profile: DataFrame, column: str) -> DataFrame:
    """Profile rows per (column, dt, dn); NULL is its own group."""
    return profile.groupBy(column, "dt", "dn").agg(F.count(F.lit(1)).alias("num")) \
        .select(column, "num", "dt", "dn")


TOP_PAYER_COLUMNS = ["uid", "memberlevel", "register", "appregurl", "regsourcename", "adname", "sitename",
                     "vip_level", "paymoney", "rownum", "dt", "dn"]


def top_payers(profile: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` biggest payers per (dn, memberlevel); ties by uid, NULL totals last."""
    ranked = row_number_top_k(profile, ["dn", "memberlevel"],
                              [F.col("paymoney").desc_nulls_last(), F.col("uid").asc()], k)
    return ranked.select(*TOP_PAYER_COLUMNS).orderBy("memberlevel", "rownum")


def daily_payment_versions(payments: DataFrame, levels: DataFrame, by_day: bool = True) -> DataFrame:
    """Per member and payment day: matched total, top VIP level, ``[day, 9999-12-31)``.

    Payments INNER JOIN levels on (vip_id, dn); unmatched payments are left out
    and unparseable amounts ignored, as are payments without a valid day.
    """
    lv = levels.select(F.col("vip_id").alias("_vip_id"), "vip_level", F.col("dn").alias("_ldn"))
    p = payments
    joined = p.join(lv, (p.vip_id == lv._vip_id) & (p.dn == lv._ldn), "inner")
    agg = joined.groupBy("uid", "dn", "dt").agg(
        F.sum(F.col("paymoney").try_cast("decimal(20,4)")).alias("paymoney"),
        F.max("vip_level").alias("vip_level"))
    return agg.where(format_business_day(F.col("dt")).isNotNull()).select(
                      "uid", F.col("paymoney").cast("decimal(20,4)").alias("paymoney"), "vip_level",
                      format_business_day(F.col("dt")).alias("start_time"),
                      F.lit(OPEN_END).alias("end_time"), "dn")


def profile_with_history(profile: DataFrame, history: DataFrame, day: str) -> DataFrame:
    """Profiles of a day with the payment history version valid on it; columns are null without one."""
    version = version_on(history, f"{day[:4]}-{day[4:6]}-{day[6:]}").select(
        *KEY, F.col("start_time").alias("history_start_time"), F.col("paymoney").alias("history_paymoney"), F.col("vip_level").alias("history_vip_level"))
    own = [c for c in profile.columns if c not in ("dt", "dn")]
    return profile.join(version, KEY, "left").select(*own, "history_start_time", "history_paymoney", "history_vip_level", "dt", "dn")


# --------------------------------------------------------------------------- runnable jobs

def member_enriched(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return enriched_members(MemberInputs.load(spark, root, day))


def member_profile(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return member_profile_table(MemberInputs.load(spark, root, day))


def member_profile_zero_filled(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return member_profile_zero_filled_table(MemberInputs.load(spark, root, day))


def _payments_and_levels(spark: SparkSession, root: str):
    return clean_table(spark, root, "member_payment"), clean_table(spark, root, "vip_level")


def member_daily_payments(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    payments, levels = _payments_and_levels(spark, root)
    return daily_payment_versions(payments.where(F.col("dt") == day), levels)


def member_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    payments, levels = _payments_and_levels(spark, root)
    return backfill(daily_payment_versions(payments, levels))


def member_history_scd2(spark: SparkSession, root: str, day: str = DEFAULT_DAY,
                        stored: DataFrame | None = None) -> DataFrame:
    """Apply ``day`` to a stored history; by default the history of all earlier days."""
    payments, levels = _payments_and_levels(spark, root)
    if stored is None:
        stored = backfill(daily_payment_versions(payments.where(F.col("dt") < day), levels))
    day_rows = daily_payment_versions(payments.where(F.col("dt") == day), levels)
    return merge_day(stored, day_rows, f"{day[:4]}-{day[4:6]}-{day[6:]}")


def member_history_append(spark: SparkSession, root: str, day: str = DEFAULT_DAY,
                          stored: DataFrame | None = None) -> DataFrame:
    """Append the day's versions to a stored history; by default the earlier days appended."""
    payments, levels = _payments_and_levels(spark, root)
    if stored is None:
        stored = daily_payment_versions(payments.where(F.col("dt") < day), levels)
    return append_versions(stored, daily_payment_versions(payments.where(F.col("dt") == day), levels))


def member_profile_history_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY, warehouse: str | None = None) -> DataFrame:
    """Profiles of a day with their history version, stored by day and site for dashboards; returns what was stored."""
    rows = profile_with_history(member_profile(spark, root, day), member_history_backfill(spark, root), day)
    path = Warehouse(spark, warehouse, root).path("dws_member_history_day")
    replace_slice(rows, path, fixed={"dt": day})
    return spark.read.schema(rows.schema).parquet(path).where(F.col("dt") == day).select(*rows.columns)


def members_by_url(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return count_by(member_profile(spark, root, day), "appregurl")


def members_by_site(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return count_by(member_profile(spark, root, day), "sitename")


def members_by_source(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return count_by(member_profile(spark, root, day), "regsourcename")


def members_by_ad(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return count_by(member_profile(spark, root, day), "adname")


def members_by_level(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return count_by(member_profile(spark, root, day), "memberlevel")


def members_by_vip_level(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return count_by(member_profile(spark, root, day), "vip_level")


def member_top_payers(spark: SparkSession, root: str, day: str = DEFAULT_DAY, k: int = 3) -> DataFrame:
    return top_payers(member_profile(spark, root, day), k)


def retention_report(registrations: DataFrame, answers: DataFrame) -> DataFrame:
    """Of the members who registered on a day, how many answer questions so many days later.

    A member is a user id on a site and registers on the earliest day of their
    registrations there.  Rows without a user id, a site or a valid day are left out.
    """
    def days(rows: DataFrame, user: str) -> DataFrame:
        return (rows.select(F.col(user).cast("long").alias("uid"), "dn", "dt")
                .where(F.col("dt").rlike(r"^[0-9]{8}$") & format_business_day(F.col("dt")).isNotNull())
                .where("uid != 0 and dn is not null"))

    members = days(registrations, "uid").groupBy("uid", "dn").agg(F.min("dt").alias("reg_dt"))
    after = F.datediff(format_business_day(F.col("dt")), format_business_day(F.col("reg_dt")))
    active = (days(answers, "userid").distinct().join(members, ["uid", "dn"]).withColumn("days_after", after)
              .where("days_after >= 0").groupBy("reg_dt", "days_after", "dn").agg(F.count("*").alias("active")))
    registered = members.groupBy("reg_dt", "dn").agg(F.count("*").alias("registered"))
    return active.join(registered, ["reg_dt", "dn"]).select("reg_dt", "days_after", "registered", "active", "dn")


def member_retention(spark: SparkSession, root: str) -> DataFrame:
    return retention_report(clean_table(spark, root, "registration"), clean_table(spark, root, "answer"))
