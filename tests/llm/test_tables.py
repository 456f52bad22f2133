from vitalake.llm.tables import IdFilter


def test_filter_keeps_all_members_and_few_others(spark):
    docs = spark.range(-5000, 20000).withColumnRenamed("id", "doc_id").unionByName(spark.createDataFrame([(None,)], "doc_id long"))
    members = docs.where("doc_id % 10 = 0")
    ids = IdFilter(members)
    inside, outside = ids.rows(docs), ids.rows(docs, inside=False)
    assert inside.join(members, "doc_id", "left_semi").count() == 2500 and inside.count() < 3200
    assert inside.count() + outside.count() == 25001
    assert IdFilter(members.limit(0)).rows(docs).count() == 0
