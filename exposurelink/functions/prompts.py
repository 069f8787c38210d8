"""LLM prompts and JSON response schemas for relevance classification, asset classification and entity matching."""

import json
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from exposurelink.vocabulary import ASSET_CLASSES, NO_MATCHING, RELEVANCE_CLASSES

# The two classification prompts. Logged replies were generated with this exact wording.
RELEVANCE_INSTRUCTION = (
    "Classify this financial news headline as relevant (1) or not relevant (0) for market impact and risk "
    "management. Consider headlines relevant if they discuss: market movements, economic indicators, central "
    "bank actions, corporate earnings, geopolitical events, or financial sector developments. Respond with "
    "just 1 or 0:"
)
ASSET_INSTRUCTION = (
    "Analyze this financial headline and identify which market exposure asset it most closely relates to. "
    "Choose from: Eurostoxx50, VSTOXX, Bund_Futures, DAX, CAC40, EUR_USD, Oil, iTraxx_Europe. If the "
    'headline does not clearly relate to any of these specific assets, respond with "None". Consider: '
    "Eurostoxx50/DAX/CAC40 for European equity indices, VSTOXX for volatility, Bund_Futures for German "
    "bonds, EUR_USD for currency, Oil for commodities, iTraxx_Europe for credit derivatives. Headline:"
)

MATCH_INSTRUCTION = (
    "The JSON below holds a name that someone typed (master_entity) and entries of a company register "
    "(candidates). Find the entry that denotes that very company, allowing for typing errors, initials, "
    "short forms and trading names. A rival, a peer or a firm that only sounds alike does not count. Copy "
    f"the entry unchanged into best_match, or write {NO_MATCHING} there. Rate your confidence from 1 (weak) "
    "to 5 (identical) in score, and give the reason in one sentence in justification."
)


@dataclass(frozen=True)
class PromptSpec:
    """A prompt instruction and the fields of its expected JSON response."""

    name: str
    instruction: str
    fields: dict[str, dict]
    max_tokens: int = 256

    def prompt(self, input_text: Column | str) -> Column:
        """Join the instruction and the untruncated input with a space. Returns null for null input."""
        return F.concat(F.lit(f"{self.instruction} "), input_text)

    def request(self, prompt: Column | str, **settings) -> Column:
        """Build the JSON body of a chat request for the prompt, with extra ``settings`` such as ``model``."""
        schema = {
            "type": "object",
            "properties": self.fields,
            "required": list(self.fields),
            "additionalProperties": False,
        }
        response_format = {
            "type": "json_schema",
            "json_schema": {"name": self.name, "schema": schema, "strict": True},
        }
        message = F.named_struct(F.lit("role"), F.lit("user"), F.lit("content"), prompt)
        constants = {
            **settings,
            "max_tokens": self.max_tokens,
            "response_format": response_format,
        }
        return build_json_object(constants, messages=F.to_json(F.array(message)))


def build_json_object(constants: dict, **json_columns: Column) -> Column:
    """Build a JSON object from pre-serialized ``json_columns`` and from ``constants``, serialized only once."""
    fields = [
        F.concat(F.lit(f'"{name}":'), value) for name, value in json_columns.items()
    ]
    fields += [
        F.lit(f'"{name}":{json.dumps(value, separators=(",", ":"))}')
        for name, value in constants.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}"))


RELEVANCE = PromptSpec(
    "relevance_classification",
    RELEVANCE_INSTRUCTION,
    {"relevant": {"type": "string", "enum": RELEVANCE_CLASSES}},
)
ASSET = PromptSpec(
    "asset_classification",
    ASSET_INSTRUCTION,
    {"exposure_asset": {"type": "string", "enum": ASSET_CLASSES}},
)
MATCH = PromptSpec(
    "entity_match_assessment",
    MATCH_INSTRUCTION,
    {
        "best_match": {"type": "string"},
        "score": {"type": "integer", "minimum": 1, "maximum": 5},
        "justification": {"type": "string"},
    },
)
