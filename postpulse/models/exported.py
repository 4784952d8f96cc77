"""Models as a single-machine trainer exports them: a vectoriser and a classifier, both as JSON."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from postpulse import schemas

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONVERTED_SCHEMA = schemas.record(schemas.MODEL_SCHEMA[1:], reason=schemas.TEXT)
# The settings that a stored model can express.
VECTORISER_SETTINGS = {
    "norm": ["l2"],
    "sublinear_tf": [False],
    "ngram_range": [[1, 1], [1, 2]],
}
CLASSIFIER_SETTINGS = {"num_class": [1]}
SPLIT_SETTINGS = {"decision_type": ["<="]}


def convert_exports(exports: DataFrame) -> DataFrame:
    """Add each export's ``terms`` and ``nodes`` in stored form, or the ``reason`` why not.

    Trees nest to any depth, which no declared schema can follow, so Python reads each export.
    """
    result_type = to_arrow_type(CONVERTED_SCHEMA)

    def convert(vectorisers, classifiers):
        models = map(_convert_export, vectorisers.to_pylist(), classifiers.to_pylist())
        return pa.array(models, result_type)

    model = F.arrow_udf(convert, CONVERTED_SCHEMA)("vectoriser", "classifier")
    return exports.withColumn("model", model).select(*exports.columns, "model.*")


def _convert_export(vectoriser_text: str | None, classifier_text: str | None) -> dict:
    try:
        vectoriser = _validate_settings(
            _parse_json(vectoriser_text, "vectoriser"), VECTORISER_SETTINGS
        )
        classifier = _validate_settings(
            _parse_json(classifier_text, "classifier"), CLASSIFIER_SETTINGS
        )
        terms = {index: term for term, index in vectoriser["vocabulary"].items()}
        idf = vectoriser["idf"]
        if max(terms) >= len(idf):
            raise ValueError(f"the term {terms[max(terms)]!r} has no idf")
        trees = enumerate(tree["tree_structure"] for tree in classifier["tree_info"])
        return {
            "terms": [
                {"term": terms[index], "idf": float(idf[index])}
                for index in sorted(terms)
            ],
            "nodes": [
                node for number, root in trees for node in _nodes(number, root, terms)
            ],
        }
    except ValueError as flaw:
        return {"reason": str(flaw)}
    except (AttributeError, KeyError, TypeError) as flaw:
        return {"reason": f"a key is missing or of the wrong type: {flaw}"}


def _parse_json(text: str | None, part: str) -> dict:
    def refuse(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=refuse)
    except (ValueError, RecursionError):
        raise ValueError(f"the {part} is not valid JSON") from None


def _validate_settings(exported: dict, settings: Mapping[str, list]) -> dict:
    for name, supported in settings.items():
        if exported[name] not in supported:
            raise ValueError(f"{name} {json.dumps(exported[name])} is not supported")
    return exported


def _nodes(tree: int, root: dict, terms: Mapping[int, str]) -> Iterator[dict]:
    """A tree's nodes, numbered level by level from 0."""
    met = [root]
    for number, node in enumerate(met):
        if "leaf_value" in node:
            yield {"tree": tree, "node": number, "leaf": float(node["leaf_value"])}
            continue
        feature = _validate_settings(node, SPLIT_SETTINGS)["split_feature"]
        if feature not in terms:
            raise ValueError(f"split_feature {feature} is no term")
        split = {"term": terms[feature], "threshold": float(node["threshold"])}
        yield {
            "tree": tree,
            "node": number,
            "low": len(met),
            "high": len(met) + 1,
            **split,
        }
        met += [node["left_child"], node["right_child"]]
