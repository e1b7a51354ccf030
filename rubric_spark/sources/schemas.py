"""Declared schemas of the input tables. Timestamps have no time zone (``TIMESTAMP_NTZ``)."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Fields supplied by the source system for each response.
RESPONSE_FIELDS = _build_schema(
    response_id=StringType(),
    prompt_id=StringType(),
    prompt_text=StringType(),
    response_text=StringType(),
    human_score=IntegerType(),
    student_id=StringType(),
    created_ts=TimestampNTZType(),
)

# A delivery adds ``ingest_seq``, a unique, non-null sequence number in arrival order.
RESPONSES = StructType([StructField("ingest_seq", LongType()), *RESPONSE_FIELDS])

TABLES = {
    "responses": RESPONSES,
    "new_responses": StructType(
        [*RESPONSES, StructField("flag_proctor", BooleanType())]
    ),
    "upload_records": _build_schema(
        source_file=StringType(),
        record_no=LongType(),
        raw_record=StringType(),
        received_ts=TimestampNTZType(),
    ),
    "students": _build_schema(
        student_id=StringType(),
        school_id=StringType(),
        grade_level=IntegerType(),
        language_group=StringType(),
    ),
    "predictions": _build_schema(
        prediction_id=LongType(),
        response_id=StringType(),
        prompt_id=StringType(),
        student_id=StringType(),
        model_name=StringType(),
        y_true=IntegerType(),
        y_pred=IntegerType(),
        confidence=DoubleType(),
        scored_ts=TimestampNTZType(),
    ),
    "eval_logits": _build_schema(
        run_id=StringType(),
        epoch=IntegerType(),
        response_id=StringType(),
        y_true=IntegerType(),
        logits=ArrayType(DoubleType()),
    ),
    "chunk_scores": _build_schema(
        response_id=StringType(),
        chunk_index=IntegerType(),
        score=DoubleType(),
        logits=ArrayType(DoubleType()),
        scored_ts=TimestampNTZType(),
    ),
    "token_sequences": _build_schema(
        sequence_id=LongType(),
        tok_input_ids=ArrayType(IntegerType()),
        tok_attention_mask=ArrayType(IntegerType()),
    ),
    "documents": _build_schema(
        doc_id=LongType(), text=StringType(), source=StringType()
    ),
}
