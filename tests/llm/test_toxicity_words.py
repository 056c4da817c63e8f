"""Short, rare and copied words in the toxicity lexicon; all texts are made up for the test."""

from listenchurn.llm import toxicity


def test_short_and_rare_words_are_learnt_and_copies_count_once(spark):
    rows = spark.range(32000).selectExpr("id", "cast(id % 4 = 0 as int) as toxic").selectExpr("toxic", """concat_ws(' ',
        'river stone trees light', concat('w', translate(id, '0123456789', 'abcdefghij')),
        if(toxic = 1, if(id % 4000 = 0, 'vlikked', 'Zug'), if(id % 3 = 0, 'zugabe', 'water'))) as text""")
    copied = spark.range(500).selectExpr("1 as toxic", "'one innocent lantern zug' as text")
    lexicon = toxicity.learn_lexicon(rows.unionByName(copied))
    assert [stem for stem, _ in lexicon.weights] == ["vlik", "vlikk", "vlikke", "vlikked", "zug "]
    score = lambda text: lexicon.score(toxicity.density(text, lexicon))
    assert score("a ZUG!") > 0.3 > score("die zugabe") == score("innocent lantern") == score("")


def test_one_label_or_no_rows_give_no_lexicon(spark):
    table = lambda *rows: spark.createDataFrame(rows, "text string, toxic int")
    for rows in ([], [("zug", 1)] * 5, [("zug", 0), (None, 0)], [("zug", None)]):
        assert toxicity.learn_lexicon(table(*rows)).weights == ()
    assert toxicity.score_texts(table(), toxicity.Lexicon(())).collect() == []
