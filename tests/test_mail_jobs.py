import pytest

from mastline.functions import mail
from mastline.jobs import mail as jobs
from tests.compare import assert_same

CASES = [
    (jobs.filter_export_notices, jobs.FILTER_EXPORT_NOTICES_SQL),
    (jobs.extract_download_links, jobs.EXTRACT_DOWNLOAD_LINKS_SQL),
    (jobs.pick_notice, jobs.PICK_NOTICE_SQL),
    (jobs.newest_notice, jobs.NEWEST_NOTICE_SQL),
    (jobs.match_downloads_to_notices, jobs.MATCH_DOWNLOADS_TO_NOTICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_link_extraction_edge_cases(spark):
    prefix = mail.LINK_PREFIX
    # Mail bodies made up for the test.
    bodies = [
        (1, f"Voir =\r\n{prefix}abcdefghijklmnop=\r\nqrstuvwxyz012345\r\nfin"),
        (2, f"{prefix}0123456789abcdef0123456789abcdef"),
        (3, "pas de lien ici, caf=C3=A9"),
        (4, None),
        (5, f"x {prefix}short"),
    ]
    df = spark.createDataFrame(bodies, "msg_index bigint, body string")
    from mastline.operators.notices import with_links
    got = {r.msg_index: r.token for r in with_links(df).collect()}
    assert got == {1: "abcdefghijklmnopqrstuvwxyz012345", 2: "0123456789abcdef0123456789abcdef",
                   3: None, 4: None, 5: "short"}


def test_triage_bounds(spark):
    sentence = mail.EXPIRED_SENTENCE.encode()
    rows = [(1, 0, b""), (2, 1000, b"x" * 1000), (3, 1001, b"x" * 1001), (4, 90, b"<p>" + sentence + b"</p>")]
    df = spark.createDataFrame(rows, "download_id bigint, length bigint, content binary")
    from mastline.operators.notices import triage_downloads
    got = {r.download_id: r.status for r in triage_downloads(df).collect()}
    assert got == {1: "empty", 2: "too_small", 3: "ok", 4: "expired"}


def test_attachment_filenames(spark):
    headers = [
        (1, ["HTTP/1.1 200 OK", "Content-Disposition: attachment; filename=\"a/b/EXPORT_1.zip\"", ""]),
        (2, ["content-disposition:attachment;FILENAME='EXPORT_2.zip'", ""]),
        (3, ["Server: x", ""]),
        (4, ["Content-Disposition: attachment; filename=old.zip", "CONTENT-DISPOSITION: inline; filename = new.zip ", ""]),
        (5, ["Content-Disposition: attachment", ""]),
    ]
    df = spark.createDataFrame(headers, "download_id bigint, headers array<string>")
    got = {r.download_id: r.filename for r in df.select("download_id", mail.attachment_filename("headers").alias("filename")).collect()}
    assert got == {1: "EXPORT_1.zip", 2: "EXPORT_2.zip", 3: None, 4: "new.zip", 5: None}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_triage_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.triage_downloads(spark, folder), folder, jobs.TRIAGE_DOWNLOADS_SQL)


@pytest.mark.parametrize("job,sql", [(jobs.drain_mailbox, jobs.DRAIN_MAILBOX_SQL),
                                     (jobs.mailbox_import_tick, jobs.MAILBOX_IMPORT_TICK_SQL)],
                         ids=["drain", "tick"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ticks_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_running_sum_matches_python(spark):
    from mastline.operators.common import distributed_running_sum
    rows = [(i, (i * 7) % 3 == 0) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "k bigint, f boolean")
    got = {r.k: r.s for r in distributed_running_sum(df, ["k"], df.f.cast("int"), "s", partitions=5).collect()}
    total, want = 0, {}
    for k, f in rows:
        total += int(f)
        want[k] = total
    assert got == want
