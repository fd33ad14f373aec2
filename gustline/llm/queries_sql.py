"""DuckDB reference SQL for the SQL-expressible parts of the built-in queries, used in tests."""

QUALITY_VERDICTS = r"""
with split as (
    select doc_id, source, coalesce(text, '') as text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
),
placed as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split),
windows as (
    select doc_id, place, string_agg(word, ' ') over eight as content, count(*) over eight as width
    from placed
    window eight as (partition by doc_id order by place rows between current row and 7 following)
),
repeated as (
    select doc_id, place from windows where width = 8
    qualify count(*) over (partition by doc_id, content) > 1
),
covered as (
    select doc_id, count(distinct place) as n_repeat_words
    from (select doc_id, unnest(range(place, place + 8)) as place from repeated) group by doc_id
),
measured as (
    select doc_id, source, len(words) as n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols,
        regexp_extract_all(text, '[^\n]*[^\x20\x09-\x0D][^\n]*') as lines,
        len(lines) - len(list_distinct(lines)) as n_dup_lines,
        coalesce(covered.n_repeat_words, 0) as repeats,
        n_words < 20 or 100 * repeats > 30 * n_words as base_failed,
        base_failed or 100 * n_symbols > 20 * n_words or word_chars > 30 * n_words as rules_failed
    from split left join covered using (doc_id)
),
hosts as (
    select source, count(*) as size, count(*) filter (rules_failed) as failures
    from measured where source is not null group by source
),
moments as (
    select *, avg(failures / size) over () as mean, var_pop(failures / size) over () as spread,
        avg(1 / size) over () as chance
    from hosts
),
shrunk as (
    select source, spread - mean * (1 - mean) * chance as real_spread,
        if(real_spread <= 0 or chance = 1, 1000,
            least(greatest((mean * (1 - mean) - spread) / real_spread, 2), 1000)) as strength,
        round((failures + mean * strength) / (size + strength), 9) as host_failure_rate
    from moments
)
select doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeats as n_repeat_words, base_failed,
    not rules_failed and coalesce(host_failure_rate <= 0.5, true) as kept,
    rules_failed, host_failure_rate, coalesce(host_failure_rate > 0.5, false) as host_blocked
from measured left join shrunk using (source)
"""

URL_RULE_MATCHES = r"""
with rules (verdict, host, path) as (
    values ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parsed as (
    select page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) as path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host
    from pages
)
select page_id, parsed.host, parsed.path, rules.host || rules.path as rule, verdict
from parsed left join rules
    on ends_with('.' || parsed.host, '.' || rules.host) and starts_with(parsed.path, rules.path)
qualify row_number() over (partition by page_id order by length(rule) desc) = 1
"""
