"""Field lists of the raw logs, one spec per landed log file.

Column names, order and types are what the jobs downstream rely on.
``keys`` lists the JSON keys read for a column in order of
preference: the source system misspells a few keys (``sequnece``,
``questtype``, ``createitme``, ``last_time``), and the correct spelling is read
as a fallback.

Kinds:
  int / long   whole number; missing or null gives 0
  sint         whole number; missing or null gives NULL (sales logs)
  text         value as written; missing or null gives NULL
  score        DECIMAL(4,1) half-up; missing gives NULL
  score0       as score, but missing or null gives 0.0
  money        DECIMAL(10,4) half-up
  ts           TIMESTAMP from yyyy-MM-dd HH:mm:ss or ISO-8601 text
"""

from __future__ import annotations

from dataclasses import dataclass, field

KIND_TYPES = {
    "int": "int", "sint": "int", "long": "bigint", "text": "string",
    "score": "decimal(4,1)", "score0": "decimal(4,1)", "money": "decimal(10,4)", "ts": "timestamp",
}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    keys: tuple[str, ...]


@dataclass(frozen=True)
class LogSpec:
    """How one raw log becomes a cleaned table."""

    name: str                 # name of the cleaned table / ingest job
    source_table: str         # landed line table
    log_file: str | None      # value of ``log`` in dimension_log, if any
    fields: tuple[Field, ...]
    partition_cols: tuple[str, ...] = ("dt", "dn")
    mask: bool = False
    decode_source: bool = False
    post: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        cols = [f.name for f in self.fields]
        if self.decode_source:
            cols.insert(cols.index("regsource") + 1, "regsourcename")
        return cols

    @property
    def schema(self) -> str:
        kinds = {f.name: KIND_TYPES[f.kind] for f in self.fields}
        return ", ".join(f"`{c}` {kinds.get(c, 'string')}" for c in self.columns)

    @property
    def source(self) -> str:
        """Name of the raw log: its file in the shared dimension table, or its own line table."""
        return self.log_file or self.source_table


def _fields(spec: str, default_int: str = "int") -> tuple[Field, ...]:
    """Parse ``"name:kind name<-key1|key2 ..."``; kind defaults to text."""
    out = []
    for token in spec.split():
        keys = None
        if "<-" in token:
            token, key_text = token.split("<-")
            keys = tuple(key_text.split("|"))
        name, _, kind = token.partition(":")
        kind = kind or "text"
        if kind == "i":
            kind = default_int
        out.append(Field(name, kind, keys or (name,)))
    return tuple(out)


def _spec(name, source, log_file, spec, default_int="int", **kw) -> LogSpec:
    return LogSpec(name, source, log_file, _fields(spec, default_int), **kw)


DIM = "dimension_log"

SPECS: dict[str, LogSpec] = {s.name: s for s in [
    # member side
    _spec("ad", DIM, "baseadlog.log", "adid:i adname dn", partition_cols=("dn",)),
    _spec("website", DIM, "baswewebsite.log",
          "siteid:i sitename siteurl delete:i createtime creator dn", partition_cols=("dn",)),
    _spec("member", "member_log", None,
          "uid:long ad_id:i birthday email fullname iconurl lastlogin mailaddr memberlevel password "
          "paymoney phone qq register regupdatetime unitname userip zipcode dt dn", mask=True),
    _spec("registration", "registration_log", None,
          "uid:long appkey appregurl bdp_uuid createtime domain isranreg regsource websiteid:i dt dn",
          decode_source=True),
    _spec("member_payment", "member_payment_log", None, "uid:long paymoney siteid:i vip_id:i dt dn"),
    _spec("vip_level", DIM, "pcenterMemViplevel.log",
          "vip_id:i vip_level start_time end_time last_modify_time<-last_time|last_modify_time "
          "max_free min_free next_level operator dn", partition_cols=("dn",)),
    # quiz side
    _spec("business", DIM, "QzBusiness.log",
          "businessid:i businessname sequence status creator createtime siteid:i dt dn"),
    _spec("center", DIM, "QzCenter.log",
          "centerid:i centername centeryear centertype openstatus centerparam description creator "
          "createtime sequence provideuser centerviewtype stage dt dn"),
    _spec("center_paper", DIM, "QzCenterPaper.log",
          "paperviewid:i centerid:i openstatus sequence creator createtime dt dn"),
    _spec("chapter", DIM, "QzChapter.log",
          "chapterid:i chapterlistid:i chaptername sequence showstatus status creator createtime "
          "courseid:i chapternum:i outchapterid:i dt dn"),
    _spec("chapter_list", DIM, "QzChapterList.log",
          "chapterlistid:i chapterlistname courseid:i chapterallnum:i sequence status creator createtime dt dn"),
    _spec("course", DIM, "QzCourse.log",
          "courseid:i majorid:i coursename coursechapter sequence<-sequnece|sequence isadvc creator "
          "createtime status chapterlistid:i pointlistid:i dt dn"),
    _spec("course_subject", DIM, "QzCourseEduSubject.log",
          "courseeduid:i edusubjectid:i courseid:i creator createtime majorid:i dt dn"),
    _spec("major", DIM, "QzMajor.log",
          "majorid:i businessid:i siteid:i majorname shortname status sequence creator createtime "
          "columm_sitetype dt dn"),
    _spec("answer", "answer_log", None,
          "userid:long paperviewid:i chapterid:i sitecourseid:i questionid:i majorid:i useranswer istrue "
          "lasttime opertype paperid:i spendtime:i score:score question_answer:i dt dn"),
    _spec("paper", DIM, "QzPaper.log",
          "paperid:i papercatid:i courseid:i paperyear chapter suitnum papername status creator createtime "
          "totalscore:score chapterid:i chapterlistid:i dt dn"),
    _spec("paper_view", DIM, "QzPaperView.log",
          "paperviewid:i paperid:i paperviewname paperparam openstatus explainurl iscontest contesttime "
          "conteststarttime contestendtime contesttimelimit dayiid:i status creator createtime "
          "paperviewcatid:i modifystatus description papertype downurl paperuse paperdifficult testreport "
          "paperuseshow dt dn"),
    _spec("point", DIM, "QzPoint.log",
          "pointid:i courseid:i pointname pointyear chapter creator createtime status modifystatus "
          "excisenum:i pointlistid:i chapterid:i sequence pointdescribe pointlevel typelist score:score "
          "thought remid pointnamelist typelistids pointlist dt dn"),
    _spec("point_question", DIM, "QzPointQuestion.log",
          "pointid:i questionid:i questype:i<-questtype|questype creator createtime dt dn"),
    _spec("question", DIM, "QzQuestion.log",
          "questionid:i parentid:i questypeid:i quesviewtype:i content answer analysis limitminute "
          "score:score0 splitscore:score0 status optnum:i lecture creator createtime modifystatus attanswer "
          "questag vanalysisaddr difficulty quesskill vdeoaddr dt dn"),
    _spec("question_type", DIM, "QzQuestionType.log",
          "quesviewtype:i viewtypename questypeid:i description status creator createtime papertypename "
          "sequence remark splitscoretype dt dn"),
    _spec("site_course", DIM, "QzSiteCourse.log",
          "sitecourseid:i siteid:i courseid:i sitecoursename coursechapter sequence status creator "
          "createtime helppaperstatus servertype boardid:i showstatus dt dn"),
    _spec("quiz_website", DIM, "QzWebsite.log",
          "siteid:i sitename domain sequence multicastserver templateserver status creator createtime "
          "multicastgateway multicastport dt dn"),
    # course sales
    _spec("sale_course", DIM, "salecourse.log",
          "courseid:i coursename status pointlistid:i majorid:i chapterid:i chaptername edusubjectid:i "
          "edusubjectname teacherid:i teachername coursemanager money:money dt dn", default_int="sint"),
    _spec("cart", "cart_log", None,
          "courseid:i orderid coursename discount:money sellmoney:money createtime:ts dt dn",
          default_int="sint"),
    _spec("course_payment", "course_payment_log", None,
          "orderid discount:money paymoney:money createtime:ts<-createitme|createtime dt dn",
          default_int="sint"),
]}

LINE_TABLES = ("answer_log", "member_log", "registration_log", "member_payment_log",
               "cart_log", "course_payment_log", "dimension_log")

MEMBER_LOGS = ("ad", "website", "member", "registration", "member_payment", "vip_level")
QUIZ_LOGS = ("quiz_website", "business", "major", "course", "site_course", "course_subject",
             "chapter_list", "chapter", "point", "point_question", "question", "question_type",
             "paper", "paper_view", "center_paper", "center", "answer")
SALES_LOGS = ("sale_course", "cart", "course_payment")
