"""Small synthetic test tables with edge cases and malformed rows.

A few hosts, accounts and IP addresses recur at timestamps on, just before and just after the
time boundaries used by the analyses. The logs span a year rollover and a DST transition.
"""

import random
from datetime import datetime, timedelta

from tests.support import timestamp_at, make_hdfs_line, add_row_ids, make_syslog_line

_START_TIMES = (
    datetime(2024, 12, 31, 22),
    datetime(2025, 3, 1, 23),
    datetime(2025, 3, 9, 1),
)
_TIME_OFFSETS = (0, 0, 60, 300, 600, 1_800, 3_600, 7_200, 21_600)
_DELAYS = (*[1.5] * 12, 0, 3_600, 3_600.000001, -3_600, -3_600.5, 200_000)
_HOST_IPS = {
    "gate": "10.0.0.1",
    "GATE": "10.0.0.1",
    "web": "10.0.0.2",
    "db": "10.0.0.3",
    "x": None,
}
_HOT_KEY_IP = "203.0.113.7"
_CLIENT_IPS = (
    *[_HOT_KEY_IP] * 6,
    "203.0.113.08",
    "203.000.113.9",
    "999.1.1.1",
    "2001:db8::1",
    "10.0.0.1",
)
_ACCOUNTS = (
    "root",
    "root",
    "root",
    "Root",
    "",
    "é",
    "e\u0301",
    "a b",
    "x from 6.6.6.6 port 1",
)

_MALFORMED_SYSLOG_LINES = (
    None,
    "",
    " \t\r\x0b\f",
    "\u00a0",
    "Jan 10 12:00:00 gate sshd[7]: ",
    "Jan 10 12:00:00 gate sshd: no pid from 1.2.3.4",
    "Jan 10 12:00:00 gate sshd[7]: two\nlines",
    "Jan\n10 12:00:00 gate sshd[7]: Invalid user wrapped from 1.2.3.4",
    "\t Jan\t10\x0b12:00:00  gate  sshd[007]:   padded 1234.5.6.7890 \r",
    "Jan 10 12:00:00 gate sshd[99999999999999999999]: check pass; user unknown",
    "Jan 10 12:00:00 gate su[1]: nested[2]: authentication failure",
    "Jan 10 12:00:00 gäte sshd[7]: FAILED PASSWORD for \u2028\x01\x85 from 1.2.3.4 port 2",
    "Feb 30 12:00:00 gate sshd[7]: Failed password for root from 5.5.5.5 port 22",
    "JAN 10 12:00:00 gate sshd[7]: Invalid user shout from 5.5.5.5",
    "Jan 10 24:00:00 gate sshd[7]: Illegal user late from 5.5.5.5",
    "Jan 10 23:59:60 gate sshd[7]: possible BREAK-IN ATTEMPT",
    "Jan 010 12:00:00 gate sshd[7]: session opened for user root",
    "Feb 30 12:00:00 web kernel: Kernel PANIC after out of memory",
)
_MALFORMED_HDFS_LINES = (
    None,
    "",
    "\tat some.Class.method(Class.java:1)",
    "250110  120000 7 INFO fs.Node: doubled space blk_1",
    "250110\t120000\t007\terror\tfs.Node$Part:\t Stored blk_1 size 5 from 10.0.1.1 ",
    "250230 120000 7 ERROR fs.Node: Stored blk_2 size 05 from /10.0.1.1",
    "250110 120060 7 FATAL fs.Node: BLK_3 and blk_-4 and blk_5",
    "250110 120000 7 INFO fs.Node: näme\u2028a/b  x\x85y1 plain",
)


def _generate_timestamp(rng: random.Random) -> datetime:
    seconds = (
        rng.choice(_TIME_OFFSETS)
        + rng.choice(_TIME_OFFSETS)
        + rng.choice((-1, 0, 0, 1))
    )
    return rng.choice(_START_TIMES) + timedelta(seconds=seconds)


def _generate_syslog_line(
    rng: random.Random, message: str, process: str, time: datetime | None = None
):
    host = rng.choice(list(_HOST_IPS))
    pid = rng.choice((7, 8))
    delay = rng.choice(_DELAYS)
    return make_syslog_line(
        time or _generate_timestamp(rng),
        message,
        host,
        process,
        pid,
        _HOST_IPS[host],
        delay,
    )


def _generate_ssh_lines(rng: random.Random) -> list[tuple]:
    templates = (
        *["Failed password for {} from {} port 22"] * 4,
        "Failed password for invalid user {} from {} port 22",
        "Accepted password for {} from {} port 22 ssh2",
        "ACCEPTED PublicKey for {} from {} port 22",
        "Invalid user {} from {}",
        "auth: check pass; user unknown",
    )
    messages = [
        rng.choice(templates).format(rng.choice(_ACCOUNTS), rng.choice(_CLIENT_IPS))
        for _ in range(1_200)
    ]
    messages += [
        f"Accepted password for {rng.choice(_ACCOUNTS)} from 10.0.0.{rng.randint(1, 3)} port 22"
        for _ in range(120)
    ]
    lines = [_generate_syslog_line(rng, message, "sshd") for message in messages]
    # Give adjacent clients overlapping username lists.
    for client in range(30):
        start = client // 2 + 20 * (client // 12)
        for username in ("admin", *range(start, start + rng.randint(4, 7))):
            message = f"Failed password for invalid user {username} from 198.51.100.{client} port 22"
            lines.append(_generate_syslog_line(rng, message, "sshd", _START_TIMES[0]))
    return lines


def _generate_linux_lines(rng: random.Random) -> list[tuple]:
    process_templates = (
        *[("su(auth)", "authentication failure; account={} remote={}")] * 3,
        ("login", "check pass; user unknown"),
        ("sudo", "{} ran /bin/sh as root"),
        ("audit", "sudo by {} from {} recorded"),
        ("cron", "session opened for user {} by (uid=0)"),
        ("cron", "session closed for user {}"),
        ("disk monitor", "write error"),
    )
    lines = [
        _generate_syslog_line(
            rng,
            template.format(rng.choice(_ACCOUNTS), rng.choice(_CLIENT_IPS)),
            process,
        )
        for process, template in rng.choices(process_templates, k=1_200)
    ]
    for fault in (
        "Out Of Memory",
        "disk: I/O error",
        "app[12]: segfault at 0",
        "link is up",
    ):
        lines.append(
            ("10.0.0.1", timestamp_at(1), f"Jan 10 12:00:00 Gate kernel: {fault}")
        )
    return lines


def _generate_hdfs_lines(rng: random.Random) -> list[tuple]:
    templates = (
        "Allocated {} for file /data/part-1",
        *["Receiving {} from /10.0.1.9:50010"] * 2,
        *["Stored {} size 100 from /10.0.1.9"] * 5,
        "Served {} to /10.0.1.9",
        "Heartbeat",
    )
    senders = ("10.0.1.1", "10.0.1.2", "10.0.1.3", "10.0.1.4", None)
    lines = []
    for block in [*range(-3, 60), *[0] * 30]:
        start = _generate_timestamp(rng)
        sampled_templates = rng.choices(templates, k=rng.choice((1, 6, 16, 16)))
        for template in sampled_templates + ["Stored {} size 99 from /10.0.1.9"] * (
            block % 9 == 1
        ):
            time = start + timedelta(seconds=rng.choice((0, 0, 0, 1, 599, 600, 601)))
            level = rng.choice((*["INFO"] * 12, "WARN", "ERROR", "FATAL", "error"))
            message = template.format(f"blk_{block}")
            lines.append(
                make_hdfs_line(
                    time, message, level, rng.choice(senders), rng.choice(_DELAYS)
                )
            )
    return lines


def _build_landed_rows(
    rng: random.Random, lines: list[tuple], malformed_lines: tuple
) -> list[tuple]:
    lines = lines + [("10.0.0.1", timestamp_at(1), text) for text in malformed_lines]
    lines += rng.choices(lines, k=len(lines) // 20)
    rng.shuffle(lines)
    return add_row_ids(lines, first=-5)


def _generate_labels(rng: random.Random) -> list[tuple]:
    labels = (*["Normal"] * 4, *["Anomaly"] * 3, "anomaly", "Anomaly ", "Unsure", None)
    block_ids = (
        *(f"blk_{number}" for number in range(-3, 70)),
        "blk_1 ",
        "BLK_3",
        None,
    )
    return add_row_ids((rng.choice(block_ids), rng.choice(labels)) for _ in range(120))


def _generate_label_files() -> list[tuple]:
    csv_texts = (
        "BlockId,Label\nblk_1,Anomaly\nblk_2,Normal\nblk_1,Normal\nblk_0,Anomaly\n",
        '\ufeffnote,label,block_id\r\n"a, ""b""\r\nc",Anomaly,blk_2\r\n\r\n,,blk_4\r\nshort',
        'block_id,label,"BlockId",Label\nblk_5,Normal,blk_900, Anomaly\n,,"",""\n',
        "\n\nBlockId,Label\n \n,\nblk_6,Anomaly,extra",
        "BlockId;Label\nblk_7;Anomaly\n",
        "blockid,Label\nblk_8,Anomaly\n",
        "BlockId,Label",
        "",
        None,
    )
    files = add_row_ids(
        ("labels.csv", timestamp_at(-index // 2), text)
        for index, text in enumerate(csv_texts)
    )
    return files + files[:2]


def _generate_log_files() -> list[tuple]:
    ssh = make_syslog_line(timestamp_at(0), "hello")[2].encode()
    hdfs = make_hdfs_line(timestamp_at(0), "blk_1")[2].encode()
    contents = (
        ("SSH", ssh + b"\r\n\r" + ssh[:5] + b"\xff\xc3" + ssh[5:] + b"\n\n " + hdfs),
        (
            "Linux",
            ssh + "\u2028\x85\ufffd😀".encode() + b"\xed\xa0\x80\xf0\x9f\r\xfe\n",
        ),
        ("HDFS", hdfs + b" \t\r" + hdfs + b"\r"),
        ("ssh", ssh),
        (None, b"\n"),
        ("SSH", b"\xff"),
        ("SSH", b""),
        ("SSH", None),
    )
    files = add_row_ids(("old.log", timestamp_at(0), *content) for content in contents)
    return files + files[:2]


def tables() -> dict[str, list[tuple]]:
    """Generate rows for all six landed tables, keyed by table name."""
    rng = random.Random(1)
    return {
        "ssh_lines": _build_landed_rows(
            rng, _generate_ssh_lines(rng), _MALFORMED_SYSLOG_LINES
        ),
        "linux_lines": _build_landed_rows(
            rng, _generate_linux_lines(rng), _MALFORMED_SYSLOG_LINES
        ),
        "hdfs_lines": _build_landed_rows(
            rng, _generate_hdfs_lines(rng), _MALFORMED_HDFS_LINES
        ),
        "block_labels": _generate_labels(rng),
        "label_files": _generate_label_files(),
        "log_files": _generate_log_files(),
    }
