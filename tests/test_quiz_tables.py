"""Which table supplies each column of the quiz dimensions and of the wide answer table.

Every input has one row whose values name their table and column, so a swapped column shows.
"""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from tutorlake.plans import quizzes as Q
from tutorlake.sources.logspecs import SPECS

DAY = {"dt": "20260304", "dn": "webA"}


def _value(table: str, column: str, kind: str, shared: set[str]):
    """The same value for a shared id in every table, another one for any other column."""
    if column in DAY:
        return DAY[column]
    name = column if column in shared else f"{table}.{column}"
    if kind == "string":
        return name
    number = int.from_bytes(name.encode(), "big") % 99_991
    return Decimal(number % 9973) / 10 if kind.startswith("decimal") else number


def _row(spark, table: str, schema, shared: set[str]):
    return spark.createDataFrame([tuple(_value(table, f.name, f.dataType.simpleString(), shared) for f in schema)], schema)


def _logs(spark, tables: tuple[str, ...], shared: set[str]):
    return {t: _row(spark, t, spark.createDataFrame([], SPECS[t].schema).schema, shared) for t in tables}


def _expected(sources: dict[str, str], inputs: dict) -> dict:
    """``{"table": "column new<-old"}`` as the values that the columns must have."""
    out = dict(DAY)
    for table, columns in sources.items():
        row = inputs[table].first()
        for column in columns.split():
            new, _, old = column.partition("<-")
            out[new] = row[old or new]
    return out


DIMENSION_SOURCES = {
    "dim_chapter": ({"chapterlistid", "chapterid", "pointid"}, {
        "chapter": "chapterid chapterlistid chaptername sequence showstatus status<-showstatus chapter_creator<-creator "
                   "chapter_createtime<-createtime chapter_courseid<-courseid chapternum outchapterid",
        "chapter_list": "chapterallnum chapterlistname",
        "point": "pointid pointname pointyear chapter excisenum pointlistid pointdescribe pointlevel typelist point_score<-score thought "
                 "remid pointnamelist typelistids pointlist",
        "point_question": "questionid questype"}),
    "dim_course": ({"courseid"}, {
        "site_course": "sitecourseid siteid courseid sitecoursename coursechapter sequence status sitecourse_creator<-creator "
                       "sitecourse_createtime<-createtime helppaperstatus servertype boardid showstatus",
        "course": "majorid coursename isadvc chapterlistid pointlistid",
        "course_subject": "courseeduid edusubjectid"}),
    "dim_major": ({"siteid", "businessid"}, {
        "major": "majorid businessid siteid majorname shortname status sequence major_creator<-creator major_createtime<-createtime",
        "business": "businessname",
        "quiz_website": "sitename domain multicastserver templateserver multicastgateway multicastport"}),
    "dim_paper": ({"paperviewid", "centerid", "paperid"}, {
        "paper_view": "paperviewid paperid paperviewname paperparam openstatus explainurl iscontest contesttime conteststarttime "
                      "contestendtime contesttimelimit dayiid status paper_view_creator<-creator paper_view_createtime<-createtime "
                      "paperviewcatid modifystatus description paperuse paperdifficult testreport paperuseshow",
        "center_paper": "centerid sequence",
        "center": "centername centeryear centertype provideuser centerviewtype stage",
        "paper": "papercatid courseid paperyear suitnum papername totalscore chapterid chapterlistid"}),
    "dim_question": ({"questypeid"}, {
        "question": "questionid parentid questypeid quesviewtype content answer analysis limitminute score splitscore status optnum "
                    "lecture creator createtime modifystatus attanswer questag vanalysisaddr difficulty quesskill vdeoaddr",
        "question_type": "viewtypename papertypename remark splitscoretype description"}),
}


@pytest.mark.parametrize("name", DIMENSION_SOURCES)
def test_dimension_columns(spark, name):
    shared, sources = DIMENSION_SOURCES[name]
    build, tables = Q.DIMENSIONS[name]
    inputs = _logs(spark, tables, shared)
    got = build(*inputs.values())
    assert [r.asDict() for r in got.collect()] == [_expected(sources, inputs)]
    for table, frame in inputs.items():  # sites are apart, and only a centre may be missing
        other = dict(inputs) | {table: frame.replace("webA", "webB", ["dn"])}
        rows = build(*other.values()).collect()
        assert len(rows) == (1 if table in ("center_paper", "center") else 0)
    twice = dict(inputs) | {tables[-1]: inputs[tables[-1]].unionAll(inputs[tables[-1]])}
    assert build(*twice.values()).count() == 2


ANSWER_SOURCES = {
    "answer": "userid questionid useranswer istrue lasttime opertype spendtime chapterid sitecourseid majorid paperviewid score "
              "user_question_answer<-question_answer",
    "dim_course": "courseid siteid sitecoursename coursechapter course_sequence<-sequence course_status<-status "
                  "course_creator<-sitecourse_creator course_createtime<-sitecourse_createtime servertype helppaperstatus boardid "
                  "showstatus coursename isadvc courseeduid edusubjectid",
    "dim_chapter": "chaptername chapternum chapterallnum outchapterid chapterlistname pointid questype pointyear chapter pointname "
                   "excisenum pointdescribe pointlevel typelist point_score thought remid pointnamelist typelistids pointlist "
                   "chapterlistid pointlistid",
    "dim_major": "businessid majorname shortname major_status<-status major_sequence<-sequence major_creator major_createtime "
                 "businessname sitename domain multicastserver templateserver multicastgateway multicastport",
    "dim_paper": "paperid paperviewname paperparam openstatus explainurl iscontest contesttime conteststarttime contestendtime "
                 "contesttimelimit dayiid paper_status<-status paper_view_creator paper_view_createtime paperviewcatid modifystatus "
                 "description paperuse testreport centerid paper_sequence<-sequence centername centeryear centertype provideuser "
                 "centerviewtype paper_stage<-stage papercatid paperyear suitnum papername totalscore",
    "dim_question": "question_parentid<-parentid questypeid quesviewtype question_content<-content question_answer<-answer "
                    "question_analysis<-analysis question_limitminute<-limitminute splitscore lecture question_creator<-creator "
                    "question_createtime<-createtime question_modifystatus<-modifystatus question_attanswer<-attanswer "
                    "question_questag<-questag question_vanalysisaddr<-vanalysisaddr question_difficulty<-difficulty quesskill vdeoaddr "
                    "question_description<-description question_splitscoretype<-splitscoretype",
}


@pytest.fixture(scope="module")
def quiz_day(spark):
    shared = set(Q.DIMENSION_IDS.values())
    schemas = {"answer": spark.createDataFrame([], SPECS["answer"].schema).schema}
    for name, (build, tables) in Q.DIMENSIONS.items():
        schemas[name] = build(*_logs(spark, tables, set()).values()).schema
    return {name: _row(spark, name, schema, shared) for name, schema in schemas.items()}


def test_answer_detail_columns(quiz_day):
    got = Q.QuizDay(*quiz_day.values()).detail()
    assert [r.asDict() for r in got.collect()] == [_expected(ANSWER_SOURCES, quiz_day)]


def test_joins_carry_each_dimension_as_one_column(quiz_day, capsys):
    """Only the last step lays out the wide rows; joins before it would copy every column again."""
    Q.QuizDay(*quiz_day.values()).detail().explain("formatted")
    widths = [int(n) for n in re.findall(r"\) Project\nOutput \[(\d+)\]", capsys.readouterr().out)]
    assert max(widths) == len(Q.ANSWER_DETAIL_COLUMNS)
    assert sorted(widths)[-2] <= len(quiz_day["answer"].columns) + len(Q.DIMENSIONS)


def test_counted_answers_stand_for_their_rows(quiz_day):
    """Repeated dimension rows and two names of a paper view multiply an answer's rows."""
    tables = dict(quiz_day)
    for name, times in (("dim_course", 2), ("dim_chapter", 3), ("dim_question", 2)):
        for _ in range(times - 1):
            tables[name] = tables[name].unionAll(quiz_day[name])
    tables["dim_paper"] = tables["dim_paper"].unionAll(tables["dim_paper"].replace("dim_paper.paperviewname", "other name", ["paperviewname"]))
    day = Q.QuizDay(*tables.values())
    rows = day.detail().groupBy("paperviewname").count().collect()
    assert {r.paperviewname: r["count"] for r in rows} == {"dim_paper.paperviewname": 12, "other name": 12}
    assert {r.paperviewname: r.copies for r in day.counted().collect()} == {r.paperviewname: r["count"] for r in rows}
    assert day.ranked("rank", best=True).count() == 24
