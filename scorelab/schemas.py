"""Declared record layouts of the service's inputs."""

from __future__ import annotations

# Cell-sample lines: field 0 is the sample code, fields 1-9 the measures, field 10 the class code.
CELL_MEASURES = ["thickness", "size", "shape", "madh", "epsize", "bnuc", "bchrom", "nNuc", "mit"]
CELL_FIELDS = ["sample_code", *CELL_MEASURES, "class_code"]
CELL_SENTINEL_FIELD = 6  # bare nuclei; '?' marks a sample that was never measured
CELL_POSITIVE_CODE = 4.0  # malignant

# Credit-application lines: 21 numbers, creditability first.
CREDIT_FIELDS = [
    "creditability", "balance", "duration", "history", "purpose", "amount", "savings",
    "employment", "instPercent", "sexMarried", "guarantors", "residenceDuration", "assets",
    "age", "concCredit", "apartment", "credits", "occupation", "dependents", "hasPhone",
    "foreign",
]
CREDIT_FEATURES = CREDIT_FIELDS[1:]
# Codes delivered 1-based that the models take 0-based.
CREDIT_ONE_BASED = [
    "balance", "savings", "employment", "sexMarried", "guarantors", "residenceDuration",
    "assets", "concCredit", "apartment", "credits", "occupation", "dependents", "hasPhone",
    "foreign",
]

# Film catalog export: the 28 catalog columns (after the film_id key) and their types.
FILM_COLUMNS = [
    ("color", "string"), ("director_name", "string"), ("num_critic_for_reviews", "int"),
    ("duration", "int"), ("director_facebook_likes", "int"), ("actor_3_facebook_likes", "int"),
    ("actor_2_name", "string"), ("actor_1_facebook_likes", "int"), ("gross", "bigint"),
    ("genres", "string"), ("actor_1_name", "string"), ("movie_title", "string"),
    ("num_voted_users", "int"), ("cast_total_facebook_likes", "int"), ("actor_3_name", "string"),
    ("facenumber_in_poster", "int"), ("plot_keywords", "string"), ("movie_imdb_link", "string"),
    ("num_user_for_reviews", "int"), ("language", "string"), ("country", "string"),
    ("content_rating", "string"), ("budget", "bigint"), ("title_year", "int"),
    ("actor_2_facebook_likes", "int"), ("imdb_score", "double"), ("aspect_ratio", "double"),
    ("movie_facebook_likes", "int"),
]
FILM_STRING_COLUMNS = [c for c, t in FILM_COLUMNS if t == "string"]
FILM_NUMERIC_COLUMNS = [c for c, t in FILM_COLUMNS if t != "string"]
# The catalog's null token: this exact text in a string cell means "missing".
FILM_NULL_TOKEN = "false"
# The film workflow's chained indexing stages, in order.
FILM_INDEX_STAGES = [
    "color", "director_facebook_likes", "actor_3_facebook_likes", "actor_2_name",
    "actor_1_facebook_likes", "director_name", "genres", "actor_1_name", "movie_title",
    "plot_keywords", "title_year",
]

# Rating events: valid ratings are half stars from 0.5 to 5.0.
RATING_MIN = 0.5
RATING_MAX = 5.0
RATING_EVENT_COLUMNS = ["viewer_id", "film_id", "rating", "rated_at", "ingested_at", "device"]

# Workflow constants shared by the split and the models.
SPLIT_SEED = 5043
TRAIN_SHARE = 0.7
