"""DuckDB reference queries for :mod:`tillsight.jobs.articles`."""

from tillsight.jobs.shared_sql import ARTICLES, tokens, tf_idf_sql

_TERMS_SQL = tf_idf_sql(ARTICLES)
_NOUNS_SQL = (
    f"FROM ({_TERMS_SQL}) WHERE term IN (SELECT term FROM lexicon WHERE pos_tag = 'n')"
)

WORD_COUNTS = r"""
    WITH lines AS (
        SELECT unnest(string_split(
            regexp_replace(regexp_replace(text, '\r\n?', chr(10), 'g'), '\n\z', ''), chr(10)
        )) AS line
        FROM documents WHERE text <> ''
    )
    SELECT word, count(*) AS occurrences
    FROM (
        SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM lines
        WHERE NOT regexp_full_match(line, ' +')
    )
    GROUP BY word
"""

ARTICLE_INDEX = (
    "SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS doc_index FROM articles"
)

TAGGED_TOKENS = f"""
    SELECT doc AS doc_id, token_no, term, pos_tag
    FROM ({tokens(ARTICLES)}) LEFT JOIN lexicon USING (term)
"""

TERM_FREQUENCIES = f"SELECT doc AS doc_id, term, tf FROM ({_TERMS_SQL})"

NOUN_DICTIONARY = f"""
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, sum(tf)::BIGINT AS occurrences
    {_NOUNS_SQL} GROUP BY term
"""

TERM_IDF = f"SELECT DISTINCT term, df, if(df >= 2, idf, 0) AS idf FROM ({_TERMS_SQL})"

NOUN_TF_IDF = f"SELECT doc AS doc_id, term, tf, tf * idf AS weight {_NOUNS_SQL}"
