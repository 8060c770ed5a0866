"""Pieces of DuckDB SQL shared by the expected-result statements of several jobs."""


def duck_payload(fields, source: str = "") -> str:
    """DuckDB JSON object of the non-null fields (merge-patching into ``{}`` drops nulls)."""
    prefix = f"{source}." if source else ""
    members = ", ".join(f"'{f}', {prefix}\"{f}\"" for f in fields)
    return f"CAST(json_merge_patch('{{}}', json_object({members})) AS VARCHAR)"


def duck_instant(expr: str) -> str:
    """DuckDB expression for the UTC instant a timestamp text denotes, or NULL."""
    t = f"trim({expr})"
    iso = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})"
    space = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    frac = f"CAST(rpad(coalesce(nullif(regexp_extract({t}, '\\.([0-9]+)', 1), ''), '0'), 6, '0') AS BIGINT)"
    offset = (
        f"(CASE WHEN substr({t}, -6, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({t}, -5, 2) AS BIGINT) * 60 + CAST(substr({t}, -2, 2) AS BIGINT))"
    )
    return (
        f"(CASE WHEN regexp_full_match({t}, '{iso}') THEN "
        f"try_strptime(substr({t}, 1, 19), '%Y-%m-%dT%H:%M:%S') + to_microseconds({frac}) - "
        f"(CASE WHEN right({t}, 1) = 'Z' THEN to_minutes(0) ELSE to_minutes({offset}) END) "
        f"WHEN regexp_full_match({t}, '{space}') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({t}, '[0-9]{{13}}') THEN make_timestamp(CAST({t} AS BIGINT) * 1000) END)"
    )


def duck_match(q: str, prefix: str = "") -> str:
    """DuckDB predicate for a topic query column ``q`` against document columns."""
    p = f"{prefix}." if prefix else ""
    pattern = (
        f"replace(replace(replace(replace(substr({q}, instr({q}, ':') + 1), '\\', '\\\\'), '%', '\\%'), '_', '\\_'), '*', '%')"
    )
    field = f"split_part({q}, ':', 1)"
    return (
        f"({q} IN ('*', '*:*') OR (instr({q}, ':') > 0 AND coalesce(CASE {field} "
        f"WHEN 'id' THEN like_escape({p}id, {pattern}, '\\') "
        f"WHEN 'file' THEN like_escape({p}file, {pattern}, '\\') "
        f"WHEN 'message' THEN like_escape({p}message, {pattern}, '\\') "
        f"WHEN 'timeStamp' THEN like_escape({p}\"timeStamp\", {pattern}, '\\') "
        f"WHEN 'version' THEN like_escape(CAST({p}version AS VARCHAR), {pattern}, '\\') END, false)))"
    )


DOC_PAYLOAD = duck_payload(("id", "file", "message", "timeStamp"))
