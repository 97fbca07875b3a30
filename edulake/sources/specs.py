"""Declarative specs of the raw JSON logs: source keys, output names and types.

One spec per log drives `parse_log`, so adding a log is adding a spec, not code.
Field kinds:

- ``int``: JSON number or digit text; absent, null or blank 0; other text NULL.
- ``text``: copied; absent or null NULL.
- ``dec1``: decimal(4,1) rounded half-up; absent, blank or non-numeric NULL.
- ``dec1z``: like ``dec1`` but absent or blank gives 0.0.
- ``bigint``: digit text to bigint, anything else (absent included) NULL.
- ``money``: decimal(18,4); unparsable NULL.

A field may list several source keys: the first key present in the object wins.
This reads the logs' odd spellings (``sequnece``, ``questtype``) before the
regular ones.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = "text"
    keys: tuple[str, ...] = ()

    @property
    def source_keys(self) -> tuple[str, ...]:
        return self.keys or (self.name,)


@dataclass(frozen=True)
class LogSpec:
    logname: str
    table: str
    fields: tuple[Field, ...]
    dated: bool = True

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]


def _spec(logname: str, table: str, cols: str, dated: bool = True, **kinds: str) -> LogSpec:
    """Build a spec from a column list; `kinds` maps a column to its kind.

    A column written as ``out<-key1|key2`` reads the first present key.
    """
    fields = []
    for item in cols.split():
        if "<-" in item:
            name, keys = item.split("<-")
            key_tuple = tuple(keys.split("|"))
        else:
            name, key_tuple = item, ()
        fields.append(Field(name, kinds.get(name, "text"), key_tuple))
    return LogSpec(logname, table, tuple(fields), dated)


def _ints(*names: str) -> dict[str, str]:
    return {n: "int" for n in names}


VIP_LEVEL = _spec(
    "vip_level.log", "dwd_vip_level",
    "vip_id vip_level start_time end_time last_modify_time max_free min_free next_level operator dn",
    dated=False, **_ints("vip_id"),
)
BASE_WEBSITE = _spec(
    "website.log", "dwd_base_website",
    "siteid sitename siteurl delete createtime creator dn",
    dated=False, **_ints("siteid", "delete"),
)
BASE_AD = _spec("ad.log", "dwd_base_ad", "adid adname dn", dated=False, **_ints("adid"))

QZ_CHAPTER = _spec(
    "qz_chapter.log", "dwd_qz_chapter",
    "chapterid chapterlistid chaptername sequence showstatus status creator createtime courseid "
    "chapternum outchapterid dt dn",
    **_ints("chapterid", "chapterlistid", "courseid", "chapternum", "outchapterid"),
)
QZ_CHAPTER_LIST = _spec(
    "qz_chapter_list.log", "dwd_qz_chapter_list",
    "chapterlistid chapterlistname courseid chapterallnum sequence status creator createtime dt dn",
    **_ints("chapterlistid", "courseid", "chapterallnum"),
)
QZ_POINT = _spec(
    "qz_point.log", "dwd_qz_point",
    "pointid courseid pointname pointyear chapter creator createtime status modifystatus excisenum "
    "pointlistid chapterid sequence pointdescribe pointlevel typelist score thought remid "
    "pointnamelist typelistids pointlist dt dn",
    score="dec1", **_ints("pointid", "courseid", "excisenum", "pointlistid", "chapterid"),
)
QZ_POINT_QUESTION = _spec(
    "qz_point_question.log", "dwd_qz_point_question",
    "pointid questionid questype<-questtype|questype creator createtime dt dn",
    **_ints("pointid", "questionid", "questype"),
)
QZ_SITE_COURSE = _spec(
    "qz_site_course.log", "dwd_qz_site_course",
    "sitecourseid siteid courseid sitecoursename coursechapter sequence status creator createtime "
    "helppaperstatus servertype boardid showstatus dt dn",
    **_ints("sitecourseid", "siteid", "courseid", "boardid"),
)
QZ_COURSE = _spec(
    "qz_course.log", "dwd_qz_course",
    "courseid majorid coursename coursechapter sequence<-sequnece|sequence isadvc creator createtime "
    "status chapterlistid pointlistid dt dn",
    **_ints("courseid", "majorid", "chapterlistid", "pointlistid"),
)
QZ_COURSE_EDUSUBJECT = _spec(
    "qz_course_edusubject.log", "dwd_qz_course_edusubject",
    "courseeduid edusubjectid courseid creator createtime majorid dt dn",
    **_ints("courseeduid", "edusubjectid", "courseid", "majorid"),
)
QZ_WEBSITE = _spec(
    "qz_website.log", "dwd_qz_website",
    "siteid sitename domain sequence multicastserver templateserver status creator createtime "
    "multicastgateway multicastport dt dn",
    **_ints("siteid"),
)
QZ_MAJOR = _spec(
    "qz_major.log", "dwd_qz_major",
    "majorid businessid siteid majorname shortname status sequence creator createtime "
    "columm_sitetype dt dn",
    **_ints("majorid", "businessid", "siteid"),
)
QZ_BUSINESS = _spec(
    "qz_business.log", "dwd_qz_business",
    "businessid businessname sequence status creator createtime siteid dt dn",
    **_ints("businessid", "siteid"),
)
QZ_PAPER_VIEW = _spec(
    "qz_paper_view.log", "dwd_qz_paper_view",
    "paperviewid paperid paperviewname paperparam openstatus explainurl iscontest contesttime "
    "conteststarttime contestendtime contesttimelimit dayiid status creator createtime "
    "paperviewcatid modifystatus description papertype downurl paperuse paperdifficult testreport "
    "paperuseshow dt dn",
    **_ints("paperviewid", "paperid", "dayiid", "paperviewcatid"),
)
QZ_CENTER_PAPER = _spec(
    "qz_center_paper.log", "dwd_qz_center_paper",
    "paperviewid centerid openstatus sequence creator createtime dt dn",
    **_ints("paperviewid", "centerid"),
)
QZ_PAPER = _spec(
    "qz_paper.log", "dwd_qz_paper",
    "paperid papercatid courseid paperyear chapter suitnum papername status creator createtime "
    "totalscore chapterid chapterlistid dt dn",
    totalscore="dec1", **_ints("paperid", "papercatid", "courseid", "chapterid", "chapterlistid"),
)
QZ_CENTER = _spec(
    "qz_center.log", "dwd_qz_center",
    "centerid centername centeryear centertype openstatus centerparam description creator "
    "createtime sequence provideuser centerviewtype stage dt dn",
    **_ints("centerid"),
)
QZ_QUESTION = _spec(
    "qz_question.log", "dwd_qz_question",
    "questionid parentid questypeid quesviewtype content answer analysis limitminute score "
    "splitscore status optnum lecture creator createtime modifystatus attanswer questag "
    "vanalysisaddr difficulty quesskill vdeoaddr dt dn",
    score="dec1z", splitscore="dec1z",
    **_ints("questionid", "parentid", "questypeid", "quesviewtype", "optnum"),
)
QZ_QUESTION_TYPE = _spec(
    "qz_question_type.log", "dwd_qz_question_type",
    "quesviewtype viewtypename questypeid description status creator createtime papertypename "
    "sequence remark splitscoretype dt dn",
    **_ints("quesviewtype", "questypeid"),
)
SALE_COURSE = _spec(
    "sale_course.log", "dwd_sale_course",
    "courseid coursename status pointlistid majorid chapterid chaptername edusubjectid "
    "edusubjectname teacherid teachername coursemanager money dt dn",
    money="money",
    **{n: "bigint" for n in ("courseid", "pointlistid", "majorid", "chapterid", "edusubjectid", "teacherid")},
)

MEMBER_DIMENSIONS = (VIP_LEVEL, BASE_WEBSITE, BASE_AD)

QUIZ_DIMENSIONS = (
    QZ_WEBSITE, QZ_BUSINESS, QZ_MAJOR, QZ_COURSE, QZ_COURSE_EDUSUBJECT, QZ_CHAPTER_LIST,
    QZ_SITE_COURSE, QZ_CHAPTER, QZ_POINT, QZ_POINT_QUESTION, QZ_QUESTION, QZ_QUESTION_TYPE,
    QZ_PAPER, QZ_PAPER_VIEW, QZ_CENTER_PAPER, QZ_CENTER,
)

ALL_LOGS = MEMBER_DIMENSIONS + QUIZ_DIMENSIONS + (SALE_COURSE,)
BY_LOGNAME = {s.logname: s for s in ALL_LOGS}
