"""Model request bodies built as JSON text by Spark expressions.

A request is
``{"domainName", "modelName", "modelPayload": {"messages", "temperature",
"top_p", "max_tokens"}}``. ``messages`` holds a system message with the
system prompt as a string, then a user message whose content is an array:
one ``{"image": <base64>}`` per image in order, then
``{"type": "text", "text": <user prompt>}``. Image parts carry no other key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ModelConfig:
    """Fixed fields of every request: target model and sampling settings."""

    # Values of the vision model deployment the requests are sent to.
    domain_name: str = "GenerativeAI"
    model_name: str = "gpt-4o"
    temperature: float = 0.5
    top_p: float = 0.95
    max_tokens: int = 3000


def content_parts(images_b64: Column, user_content: Column) -> Column:
    """The user message's content: image parts in order, then the text part.

    ``to_json`` leaves out null struct fields, which keeps image parts to the
    single key ``image``.
    """
    image_parts = F.transform(images_b64, lambda b: F.struct(
        b.alias("image"), F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("string").alias("text")))
    text_part = F.struct(F.lit(None).cast("string").alias("image"), F.lit("text").alias("type"),
                         user_content.alias("text"))
    return F.concat(image_parts, F.array(text_part))


def request_json(images_b64: Column, system_content: Column, user_content: Column,
                 config: ModelConfig = ModelConfig()) -> Column:
    """The request body for ``images_b64`` (array of base64 strings) and prompts."""
    system_msg = F.to_json(F.struct(F.lit("system").alias("role"),
                                    system_content.alias("content")))
    user_msg = F.to_json(F.struct(F.lit("user").alias("role"),
                                  content_parts(images_b64, user_content).alias("content")))
    head = F.to_json(F.struct(F.lit(config.domain_name).alias("domainName"),
                              F.lit(config.model_name).alias("modelName")))
    tail = F.to_json(F.struct(F.lit(config.temperature).alias("temperature"),
                              F.lit(config.top_p).alias("top_p"),
                              F.lit(config.max_tokens).alias("max_tokens")))
    # head is {"domainName":..,"modelName":..} and tail {"temperature":..,..}:
    # drop head's closing brace and tail's opening one, and splice.
    return F.concat(
        F.substring(head, F.lit(1), F.length(head) - 1),
        F.lit(',"modelPayload":{"messages":['), system_msg, F.lit(","), user_msg, F.lit("],"),
        F.substring(tail, F.lit(2), F.length(tail)), F.lit("}"))
