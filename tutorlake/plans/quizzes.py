"""Quiz warehouse: five dimensions, the wide answer table and its reports.

Every dimension is built from one business day of cleaned dimension logs and
joined on its id *and* the site ``dn`` (ids are scoped by site).  The answer
table joins each answer to all five dimensions.  The chapter dimension holds
one row per chapter, point and point-question, and answers join it on the
chapter alone, so one answer yields one row per question of its chapter; the
reports count those rows as they are (``match_question=True`` joins on the
question too).

Dimensions are bounded by the catalogue, not by traffic.  Spark measures them when
the answer join runs and sends small ones to the answers, which then stay in place.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake import DEFAULT_DAY
from tutorlake.functions.codes import score_segment
from tutorlake.functions.numeric import rounded_mean, share_ratio
from tutorlake.operators.ranking import top_k_rows
from tutorlake.plans.warehouse import Warehouse
from tutorlake.sources.ingest import clean_table
from tutorlake.sources.logspecs import SPECS


def _day(spark: SparkSession, root: str, name: str, day: str) -> DataFrame:
    return clean_table(spark, root, name, day)


# --------------------------------------------------------------------------- dimensions

def build_dim_chapter(chapter: DataFrame, chapter_list: DataFrame, point: DataFrame,
                      point_question: DataFrame) -> DataFrame:
    """Chapters with their list, points and point questions (inner joins on id and dn)."""
    c, cl, p, pq = chapter.alias("c"), chapter_list.alias("cl"), point.alias("p"), point_question.alias("pq")
    joined = (c.join(cl, (F.col("c.chapterlistid") == F.col("cl.chapterlistid")) & (F.col("c.dn") == F.col("cl.dn")))
              .join(p, (F.col("c.chapterid") == F.col("p.chapterid")) & (F.col("c.dn") == F.col("p.dn")))
              .join(pq, (F.col("p.pointid") == F.col("pq.pointid")) & (F.col("p.dn") == F.col("pq.dn"))))
    return joined.selectExpr(
        "c.chapterid", "c.chapterlistid", "c.chaptername", "c.sequence", "c.showstatus",
        "c.showstatus AS status", "c.creator AS chapter_creator",
        "c.createtime AS chapter_createtime", "c.courseid AS chapter_courseid",
        "c.chapternum", "cl.chapterallnum", "c.outchapterid", "cl.chapterlistname", "p.pointid",
        "pq.questionid", "pq.questype", "p.pointname", "p.pointyear", "p.chapter", "p.excisenum",
        "p.pointlistid", "p.pointdescribe", "p.pointlevel", "p.typelist", "p.score AS point_score",
        "p.thought", "p.remid", "p.pointnamelist", "p.typelistids", "p.pointlist", "c.dt", "c.dn",
    )


def build_dim_course(site_course: DataFrame, course: DataFrame, course_subject: DataFrame) -> DataFrame:
    """Site courses with their course and subject links (inner joins on courseid and dn)."""
    s, c, e = site_course.alias("s"), course.alias("c"), course_subject.alias("e")
    joined = (s.join(c, (F.col("s.courseid") == F.col("c.courseid")) & (F.col("s.dn") == F.col("c.dn")))
              .join(e, (F.col("s.courseid") == F.col("e.courseid")) & (F.col("s.dn") == F.col("e.dn"))))
    return joined.selectExpr(
        "s.sitecourseid", "s.siteid", "s.courseid", "s.sitecoursename", "s.coursechapter", "s.sequence",
        "s.status", "s.creator AS sitecourse_creator",
        "s.createtime AS sitecourse_createtime", "s.helppaperstatus", "s.servertype",
        "s.boardid", "s.showstatus", "c.majorid", "c.coursename", "c.isadvc", "c.chapterlistid",
        "c.pointlistid", "e.courseeduid", "e.edusubjectid", "s.dt", "s.dn",
    )


def build_dim_major(major: DataFrame, website: DataFrame, business: DataFrame) -> DataFrame:
    """Majors with their quiz website and business line (inner joins on id and dn)."""
    m, w, b = major.alias("m"), website.alias("w"), business.alias("b")
    joined = (m.join(w, (F.col("m.siteid") == F.col("w.siteid")) & (F.col("m.dn") == F.col("w.dn")))
              .join(b, (F.col("m.businessid") == F.col("b.businessid")) & (F.col("m.dn") == F.col("b.dn"))))
    return joined.selectExpr(
        "m.majorid", "m.businessid", "m.siteid", "m.majorname", "m.shortname", "m.status", "m.sequence",
        "m.creator AS major_creator", "m.createtime AS major_createtime",
        "b.businessname", "w.sitename", "w.domain", "w.multicastserver", "w.templateserver",
        "w.multicastgateway", "w.multicastport", "m.dt", "m.dn",
    )


def build_dim_paper(paper_view: DataFrame, center_paper: DataFrame, center: DataFrame,
                    paper: DataFrame) -> DataFrame:
    """Paper views LEFT JOIN centre link, LEFT JOIN centre, INNER JOIN paper (all on id and dn)."""
    v, cp, ce, p = paper_view.alias("v"), center_paper.alias("cp"), center.alias("ce"), paper.alias("p")
    joined = (v.join(cp, (F.col("v.paperviewid") == F.col("cp.paperviewid")) & (F.col("v.dn") == F.col("cp.dn")), "left")
              .join(ce, (F.col("cp.centerid") == F.col("ce.centerid")) & (F.col("v.dn") == F.col("ce.dn")), "left")
              .join(p, (F.col("v.paperid") == F.col("p.paperid")) & (F.col("v.dn") == F.col("p.dn")), "inner"))
    return joined.selectExpr(
        "v.paperviewid", "v.paperid", "v.paperviewname", "v.paperparam", "v.openstatus", "v.explainurl",
        "v.iscontest", "v.contesttime", "v.conteststarttime", "v.contestendtime", "v.contesttimelimit",
        "v.dayiid", "v.status", "v.creator AS paper_view_creator",
        "v.createtime AS paper_view_createtime", "v.paperviewcatid", "v.modifystatus",
        "v.description", "v.paperuse", "v.paperdifficult", "v.testreport", "v.paperuseshow", "cp.centerid",
        "cp.sequence", "ce.centername", "ce.centeryear", "ce.centertype", "ce.provideuser",
        "ce.centerviewtype", "ce.stage", "p.papercatid", "p.courseid", "p.paperyear", "p.suitnum",
        "p.papername", "p.totalscore", "p.chapterid", "p.chapterlistid", "v.dt", "v.dn",
    )


def build_dim_question(question: DataFrame, question_type: DataFrame) -> DataFrame:
    """Questions with their question type (inner join on questypeid and dn)."""
    q, t = question.alias("q"), question_type.alias("t")
    joined = q.join(t, (F.col("q.questypeid") == F.col("t.questypeid")) & (F.col("q.dn") == F.col("t.dn")))
    return joined.selectExpr(
        "q.questionid", "q.parentid", "q.questypeid", "q.quesviewtype", "q.content", "q.answer", "q.analysis",
        "q.limitminute", "q.score", "q.splitscore", "q.status", "q.optnum", "q.lecture", "q.creator",
        "q.createtime", "q.modifystatus", "q.attanswer", "q.questag", "q.vanalysisaddr", "q.difficulty",
        "q.quesskill", "q.vdeoaddr", "t.viewtypename", "t.papertypename", "t.remark", "t.splitscoretype",
        "t.description", "q.dt", "q.dn",
    )


#: How each dimension is built, and from which cleaned tables.
DIMENSIONS = {
    "dim_course": (build_dim_course, ("site_course", "course", "course_subject")),
    "dim_chapter": (build_dim_chapter, ("chapter", "chapter_list", "point", "point_question")),
    "dim_major": (build_dim_major, ("major", "quiz_website", "business")),
    "dim_paper": (build_dim_paper, ("paper_view", "center_paper", "center", "paper")),
    "dim_question": (build_dim_question, ("question", "question_type")),
}


def _dimension(spark: SparkSession, root: str, name: str, day: str) -> DataFrame:
    build, tables = DIMENSIONS[name]
    return build(*[_day(spark, root, table, day) for table in tables])


def dim_chapter(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _dimension(spark, root, "dim_chapter", day)


def dim_course(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _dimension(spark, root, "dim_course", day)


def dim_major(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _dimension(spark, root, "dim_major", day)


def dim_paper(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _dimension(spark, root, "dim_paper", day)


def dim_question(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    return _dimension(spark, root, "dim_question", day)


# --------------------------------------------------------------------------- wide answer table

ANSWER_DETAIL_COLUMNS = [
    ("a", "userid"), ("co", "courseid"), ("a", "questionid"), ("a", "useranswer"), ("a", "istrue"),
    ("a", "lasttime"), ("a", "opertype"), ("pa", "paperid"), ("a", "spendtime"), ("a", "chapterid"),
    ("ch", "chaptername"), ("ch", "chapternum"), ("ch", "chapterallnum"), ("ch", "outchapterid"),
    ("ch", "chapterlistname"), ("ch", "pointid"), ("ch", "questype"), ("ch", "pointyear"), ("ch", "chapter"),
    ("ch", "pointname"), ("ch", "excisenum"), ("ch", "pointdescribe"), ("ch", "pointlevel"),
    ("ch", "typelist"), ("ch", "point_score"), ("ch", "thought"), ("ch", "remid"), ("ch", "pointnamelist"),
    ("ch", "typelistids"), ("ch", "pointlist"), ("a", "sitecourseid"), ("co", "siteid"),
    ("co", "sitecoursename"), ("co", "coursechapter"), ("co", "sequence", "course_sequence"),
    ("co", "status", "course_status"), ("co", "sitecourse_creator", "course_creator"),
    ("co", "sitecourse_createtime", "course_createtime"), ("co", "servertype"), ("co", "helppaperstatus"),
    ("co", "boardid"), ("co", "showstatus"), ("a", "majorid"), ("co", "coursename"), ("co", "isadvc"),
    ("ch", "chapterlistid"), ("ch", "pointlistid"), ("co", "courseeduid"), ("co", "edusubjectid"),
    ("ma", "businessid"), ("ma", "majorname"), ("ma", "shortname"), ("ma", "status", "major_status"),
    ("ma", "sequence", "major_sequence"), ("ma", "major_creator"), ("ma", "major_createtime"),
    ("ma", "businessname"), ("ma", "sitename"), ("ma", "domain"), ("ma", "multicastserver"),
    ("ma", "templateserver"), ("ma", "multicastgateway"), ("ma", "multicastport"), ("a", "paperviewid"),
    ("pa", "paperviewname"), ("pa", "paperparam"), ("pa", "openstatus"), ("pa", "explainurl"),
    ("pa", "iscontest"), ("pa", "contesttime"), ("pa", "conteststarttime"), ("pa", "contestendtime"),
    ("pa", "contesttimelimit"), ("pa", "dayiid"), ("pa", "status", "paper_status"),
    ("pa", "paper_view_creator"), ("pa", "paper_view_createtime"), ("pa", "paperviewcatid"),
    ("pa", "modifystatus"), ("pa", "description"), ("pa", "paperuse"), ("pa", "testreport"),
    ("pa", "centerid"), ("pa", "sequence", "paper_sequence"), ("pa", "centername"), ("pa", "centeryear"),
    ("pa", "centertype"), ("pa", "provideuser"), ("pa", "centerviewtype"), ("pa", "stage", "paper_stage"),
    ("pa", "papercatid"), ("pa", "paperyear"), ("pa", "suitnum"), ("pa", "papername"), ("pa", "totalscore"),
    ("qu", "parentid", "question_parentid"), ("qu", "questypeid"), ("qu", "quesviewtype"),
    ("qu", "content", "question_content"), ("qu", "answer", "question_answer"),
    ("qu", "analysis", "question_analysis"), ("qu", "limitminute", "question_limitminute"), ("a", "score"),
    ("qu", "splitscore"), ("qu", "lecture"), ("qu", "creator", "question_creator"),
    ("qu", "createtime", "question_createtime"), ("qu", "modifystatus", "question_modifystatus"),
    ("qu", "attanswer", "question_attanswer"), ("qu", "questag", "question_questag"),
    ("qu", "vanalysisaddr", "question_vanalysisaddr"), ("qu", "difficulty", "question_difficulty"),
    ("qu", "quesskill"), ("qu", "vdeoaddr"), ("qu", "description", "question_description"),
    ("qu", "splitscoretype", "question_splitscoretype"), ("a", "question_answer", "user_question_answer"),
    ("a", "dt"), ("a", "dn"),
]


def build_answer_detail(answers: DataFrame, course: DataFrame, chapter: DataFrame, major: DataFrame,
                        paper: DataFrame, question: DataFrame, match_question: bool = False, more: tuple[str, ...] = ()) -> DataFrame:
    """Answers INNER JOIN the five dimensions, each on its id and dn.

    ``score`` is the answer's, ``paperid`` the paper dimension's, ``courseid``
    the course dimension's.  One answer gives one row per matching row of every
    dimension (the chapter dimension fans out per point question unless
    ``match_question`` also joins on the question id).  ``more`` names further columns of
    the answers to keep.
    """
    def join(joined: DataFrame, name: str, dimension: DataFrame, *ids: str) -> DataFrame:
        """A dimension's columns stay one struct until the last step, so that later joins copy them at once."""
        keys = [*ids, "dn"]
        kept = F.struct(*[item[1] for item in ANSWER_DETAIL_COLUMNS if item[0] == name])
        side = dimension.select(*[F.col(key).alias(f"{name}_{key}") for key in keys], kept.alias(name))
        return joined.join(side, reduce(Column.__and__, [F.col(f"a.{key}") == F.col(f"{name}_{key}") for key in keys]))

    joined = join(answers.alias("a"), "co", course, "sitecourseid")
    joined = join(joined, "ch", chapter, "chapterid", *["questionid"] * match_question)
    joined = join(joined, "ma", major, "majorid")
    joined = join(joined, "pa", paper, "paperviewid")
    joined = join(joined, "qu", question, "questionid")
    cols = [f"{item[0]}.{item[1]} AS {item[2] if len(item) > 2 else item[1]}" for item in ANSWER_DETAIL_COLUMNS]
    return joined.selectExpr(*cols, *[f"a.{c}" for c in more])


@dataclass
class QuizDay:
    """A day's cleaned answers and its five dimensions."""

    answers: DataFrame
    dim_course: DataFrame
    dim_chapter: DataFrame
    dim_major: DataFrame
    dim_paper: DataFrame
    dim_question: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str, day: str, warehouse: str | None = None) -> QuizDay:
        """From the logs landed under ``root``, or from what a daily run stored in ``warehouse``."""
        if warehouse is None:
            return cls(_day(spark, root, "answer", day), *[_dimension(spark, root, name, day) for name in DIMENSIONS])
        store = Warehouse(spark, warehouse)
        empty = {name: spark.createDataFrame([], spec.schema) for name, spec in SPECS.items()}
        stored = {"dwd_answer": empty["answer"]} | {f"dws_{name}": build(*[empty[t] for t in tables]) for name, (build, tables) in DIMENSIONS.items()}
        return cls(*[store.read_day(table, frame.schema, day) for table, frame in stored.items()])

    def detail(self, match_question: bool = False, more: tuple[str, ...] = ()) -> DataFrame:
        """The wide answer table."""
        return build_answer_detail(*[getattr(self, f.name) for f in fields(self)], match_question=match_question, more=more)

    def counted(self) -> DataFrame:
        """Answers with ``copies``, the number of rows that each has in the wide table.

        An answer has a row here for each name of its paper view, and none if a dimension lacks it.
        """
        out, copies = self.answers.withColumnRenamed("question_answer", "user_question_answer"), F.lit(1).cast("bigint")
        for name, column in DIMENSION_IDS.items():
            more = ["paperviewname"] if name == "dim_paper" else []
            matches = getattr(self, name).groupBy(column, "dn", *more).agg(F.count("*").alias(f"in_{name}"))
            out, copies = out.join(matches, [column, "dn"]), copies * F.col(f"in_{name}")
        return out.withColumn("copies", copies)

    def ranked(self, method: str, best: bool, k: int = 3) -> DataFrame:
        """Rows of the wide table per paper view whose score ranks within ``k``.

        ``best=True`` orders scores descending with NULL last; ``best=False`` ascending with
        NULL first.  Ranking is per ``paperviewid`` across sites.  Only the answers that are
        kept meet the dimensions' columns.
        """
        kept = top_k_rows(self.answers, ["paperviewid"], "score", k, method=method, ascending=not best, nulls_first=not best,
                          among=self.counted(), copies="copies")
        return replace(self, answers=kept).detail(more=("rk",)).select(*RANK_COLUMNS)


def answer_detail(spark: SparkSession, root: str, day: str = DEFAULT_DAY, match_question: bool = False) -> DataFrame:
    """The day's wide answer table built from the landed logs under ``root``."""
    return QuizDay.load(spark, root, day).detail(match_question)


#: The id by which answers find their row of each dimension.
DIMENSION_IDS = {"dim_course": "sitecourseid", "dim_chapter": "chapterid", "dim_major": "majorid",
                 "dim_paper": "paperviewid", "dim_question": "questionid"}


def missing_dimensions(answers: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Ids of a day's answers that a dimension lacks, with the number of answers they lose.

    ``dimensions`` has the tables by the names of ``DIMENSION_IDS``.  Answers are counted
    by id in one pass before they meet any dimension.  A missing id or site matches nothing.
    """
    ids = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(column).cast("int").alias("missing_id"))
                    for name, column in DIMENSION_IDS.items()])
    used = answers.select(F.inline(ids), "dt", "dn").groupBy("dimension", "missing_id", "dt", "dn").agg(F.count("*").alias("answers"))
    known = reduce(DataFrame.unionByName, [
        dimensions[name].select(F.lit(name).alias("dimension"), F.col(column).cast("int").alias("missing_id"), "dn").distinct()
        for name, column in DIMENSION_IDS.items()])
    return (used.join(known, ["dimension", "missing_id", "dn"], "left_anti")
            .select("dimension", "missing_id", "answers", "dt", "dn"))


def answer_missing_dimensions(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The dimension ids whose absence makes the wide answer table lose answers of the day."""
    tables = QuizDay.load(spark, root, day)
    return missing_dimensions(tables.answers, {name: getattr(tables, name) for name in DIMENSION_IDS})


# --------------------------------------------------------------------------- reports

PAPER = ["paperviewid", "paperviewname", "dt", "dn"]
RANK_COLUMNS = ["userid", "paperviewid", "paperviewname", "chaptername", "pointname", "sitecoursename",
                "coursename", "majorname", "shortname", "papername", "score", "dt", "dn", "rk"]


def _copies(rows: DataFrame) -> Column:
    return F.col("copies") if "copies" in rows.columns else F.lit(1).cast("bigint")


def _count(condition: Column, rows: DataFrame) -> Column:
    return F.sum(F.when(condition, _copies(rows)).otherwise(0))


# Reports take rows of the wide answer table, or counted answers, whose ``copies`` say how many of those they stand for.

def paper_averages_report(rows: DataFrame) -> DataFrame:
    """Mean score and mean time spent per paper, half-up to one decimal, best first."""
    copies = _copies(rows)
    agg = rows.groupBy(*PAPER).agg(
        F.sum((F.col("score") * 10).cast("bigint") * copies).alias("_s"), _count(F.col("score").isNotNull(), rows).alias("_ns"),
        F.sum(F.col("spendtime").cast("bigint") * copies).alias("_t"), _count(F.col("spendtime").isNotNull(), rows).alias("_nt"))
    return (agg.select("paperviewid", "paperviewname",
                       rounded_mean(F.col("_s"), F.col("_ns"), 10, "decimal(4,1)").alias("avgscore"),
                       rounded_mean(F.col("_t"), F.col("_nt"), 1, "decimal(10,1)").alias("avgspendtime"),
                       "dt", "dn")
            .orderBy(F.col("avgscore").desc(), F.col("avgspendtime").desc()))


def paper_score_range_report(rows: DataFrame) -> DataFrame:
    """Highest and lowest score per paper."""
    return rows.groupBy(*PAPER).agg(F.max("score").alias("maxscore"), F.min("score").alias("minscore")) \
        .select("paperviewid", "paperviewname", "maxscore", "minscore", "dt", "dn")


#: Width of the ranges of user ids that are listed apart.
ID_RANGE = 1 << 16


def paper_segment_users_report(rows: DataFrame) -> DataFrame:
    """User ids per paper and score band, ascending with repeats, comma-joined.

    Rows are first counted per user.  Ranges of ids are listed apart and their lists joined
    in order, so what a task holds of a band is text, and only once.
    """
    band, in_order = [*PAPER, "score_segment"], lambda parts: F.array_join(F.transform(F.sort_array(parts), lambda part: part["text"]), ",")
    per_user = rows.withColumn("score_segment", score_segment(F.col("score"))).groupBy(*band, "userid").agg(F.sum(_copies(rows)).alias("n"))
    text = F.expr("trim(trailing ',' from repeat(concat(userid, ','), int(n)))")
    ranges = (per_user.select(*band, "userid", text.alias("text")).groupBy(*band, F.floor(F.col("userid") / ID_RANGE).alias("range"))
              .agg(F.nullif(in_order(F.collect_list(F.struct("userid", "text"))), F.lit("")).alias("text")))
    return (ranges.groupBy(*band).agg(in_order(F.collect_list(F.struct("range", "text"))).alias("userids"))
            .select("paperviewid", "paperviewname", "score_segment", "userids", "dt", "dn"))


def paper_pass_rate_report(rows: DataFrame, pass_mark: int = 60) -> DataFrame:
    """Failing (< mark) and passing (>= mark) rows and pass rate per paper."""
    agg = rows.groupBy(*PAPER).agg(
        _count(F.col("score") < pass_mark, rows).alias("unpasscount"),
        _count(F.col("score") >= pass_mark, rows).alias("passcount"))
    return agg.select("paperviewid", "paperviewname", "unpasscount", "passcount",
                      share_ratio(F.col("passcount"), F.col("unpasscount")).alias("rate"), "dt", "dn")


def paper_pass_rate_strict_report(rows: DataFrame, pass_mark: int = 60) -> DataFrame:
    """Older rule: 0..mark fails, above mark passes; only papers with both."""
    agg = rows.groupBy(*PAPER).agg(
        _count(F.col("score").between(0, pass_mark), rows).alias("unpasscount"),
        _count(F.col("score") > pass_mark, rows).alias("passcount"))
    return (agg.where((F.col("unpasscount") > 0) & (F.col("passcount") > 0))
            .select("paperviewid", "paperviewname", "unpasscount", "passcount",
                    share_ratio(F.col("passcount"), F.col("unpasscount")).alias("rate"), "dt", "dn"))


def question_error_rate_report(rows: DataFrame, keep_one_sided: bool = False) -> DataFrame:
    """Wrong and right rows and error rate per question, most errors first.

    By default only questions answered both ways appear; ``keep_one_sided``
    keeps every question with at least one right or wrong row.
    """
    flag = F.col("user_question_answer")
    agg = rows.groupBy("questionid", "dt", "dn").agg(
        _count(flag == 0, rows).alias("errcount"), _count(flag == 1, rows).alias("rightcount"))
    if keep_one_sided:
        agg = agg.where(F.col("errcount") + F.col("rightcount") > 0)
    else:
        agg = agg.where((F.col("errcount") > 0) & (F.col("rightcount") > 0))
    return (agg.select("questionid", "errcount", "rightcount",
                       share_ratio(F.col("errcount"), F.col("rightcount")).alias("rate"), "dt", "dn")
            .orderBy(F.col("errcount").desc()))


def distinct_users_estimate(answers: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct users per (paperviewid, dt, dn) from mergeable HLL sketches.

    With ``lg_k=12`` the sketch counts exactly up to a few hundred values and
    stays within about 2% beyond; sketches merge map-side, so no group is
    ever collected.  A group whose user ids are all missing has 0 users.
    """
    return (answers.groupBy("paperviewid", "dt", "dn")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userid", lg_k)).alias("users"))
            .select("paperviewid", "dt", "dn", F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users")))


def score_quantiles_estimate(answers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of scores per (paperviewid, dt, dn)."""
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (answers.where(F.col("score").isNotNull())
            .groupBy("paperviewid", "dt", "dn").agg(q.alias("_q"))
            .select("paperviewid", "dt", "dn", F.col("_q")[0].cast("decimal(4,1)").alias("median"),
                    F.col("_q")[1].cast("decimal(4,1)").alias("p90")))


# --------------------------------------------------------------------------- runnable jobs

# ``warehouse`` names stored tables to read instead of the raw logs.

def paper_averages(spark: SparkSession, root: str, day: str = DEFAULT_DAY, warehouse: str | None = None) -> DataFrame:
    return paper_averages_report(QuizDay.load(spark, root, day, warehouse).counted())


def paper_score_range(spark: SparkSession, root: str, day: str = DEFAULT_DAY, warehouse: str | None = None) -> DataFrame:
    return paper_score_range_report(QuizDay.load(spark, root, day, warehouse).counted())


def paper_segment_users(spark: SparkSession, root: str, day: str = DEFAULT_DAY, warehouse: str | None = None) -> DataFrame:
    return paper_segment_users_report(QuizDay.load(spark, root, day, warehouse).counted())


def paper_pass_rate(spark: SparkSession, root: str, day: str = DEFAULT_DAY, pass_mark: int = 60, warehouse: str | None = None) -> DataFrame:
    return paper_pass_rate_report(QuizDay.load(spark, root, day, warehouse).counted(), pass_mark)


def paper_pass_rate_strict(spark: SparkSession, root: str, day: str = DEFAULT_DAY, pass_mark: int = 60, warehouse: str | None = None) -> DataFrame:
    return paper_pass_rate_strict_report(QuizDay.load(spark, root, day, warehouse).counted(), pass_mark)


def question_error_rate(spark: SparkSession, root: str, day: str = DEFAULT_DAY, warehouse: str | None = None) -> DataFrame:
    return question_error_rate_report(QuizDay.load(spark, root, day, warehouse).counted())


def question_error_rate_all(spark: SparkSession, root: str, day: str = DEFAULT_DAY, warehouse: str | None = None) -> DataFrame:
    return question_error_rate_report(QuizDay.load(spark, root, day, warehouse).counted(), keep_one_sided=True)


def paper_top_rank(spark: SparkSession, root: str, day: str = DEFAULT_DAY, k: int = 3, warehouse: str | None = None) -> DataFrame:
    return QuizDay.load(spark, root, day, warehouse).ranked("rank", best=True, k=k)


def paper_bottom_rank(spark: SparkSession, root: str, day: str = DEFAULT_DAY, k: int = 3, warehouse: str | None = None) -> DataFrame:
    return QuizDay.load(spark, root, day, warehouse).ranked("rank", best=False, k=k)


def paper_top_dense_rank(spark: SparkSession, root: str, day: str = DEFAULT_DAY, k: int = 3, warehouse: str | None = None) -> DataFrame:
    return QuizDay.load(spark, root, day, warehouse).ranked("dense_rank", best=True, k=k)


def paper_bottom_dense_rank(spark: SparkSession, root: str, day: str = DEFAULT_DAY, k: int = 3, warehouse: str | None = None) -> DataFrame:
    return QuizDay.load(spark, root, day, warehouse).ranked("dense_rank", best=False, k=k)


def paper_distinct_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_users_estimate(clean_table(spark, root, "answer"))


def paper_score_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return score_quantiles_estimate(clean_table(spark, root, "answer"))
