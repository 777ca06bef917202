"""Small tables that tests build."""

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    """Documents from ``(doc_id, text, lang, source)``, with columns whose names operators use themselves."""
    full = [(i, text, lang, source, None if text is None else len(text), "kept", 7) for i, text, lang, source in rows]
    return spark.createDataFrame(full, DOCUMENTS + ", found string, score int")


def store(spark, folder, **tables):
    """Write tables where a job that takes ``(spark, folder)`` reads them."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def by_id(df, key="doc_id"):
    return {r[key]: r.asDict() for r in df.collect()}
