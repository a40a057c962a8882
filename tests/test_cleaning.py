"""Dropping blank texts and renaming the label column. All rows are made up."""

from __future__ import annotations

import pytest

from moodline.operators.cleaning import drop_blank
from moodline.sources.corpus import rename_label


def test_blank_texts_are_dropped_and_others_kept(spark):
    texts = ["a", " b ", "", "  ", "\t\n", "　 ", "﻿", None, "0"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert sorted(r.id for r in drop_blank(rows, "text").collect()) == [0, 1, 8]


def test_the_label_is_renamed_in_place_and_has_to_be_there(spark):
    rows = spark.createDataFrame([(1, 0, "a")], "id long, label int, text string")
    renamed = rename_label(rows)
    assert renamed.columns == ["id", "labels", "text"] and renamed.first().labels == 0
    with pytest.raises(ValueError, match="label"):
        rename_label(renamed)
