"""Column expressions (all JVM-side, no Python UDFs) used by the jobs."""

from tutorlake.functions.codes import decode_reg_source, decode_stream_channel, score_segment
from tutorlake.functions.json_fields import (
    is_json_object, json_int, json_money, json_score, json_text, json_timestamp, parse_line,
)
from tutorlake.functions.masking import mask_fullname, mask_password, mask_phone

__all__ = [
    "decode_reg_source", "decode_stream_channel", "score_segment",
    "is_json_object", "json_int", "json_money", "json_score", "json_text", "json_timestamp",
    "parse_line", "mask_fullname", "mask_password", "mask_phone",
    
]
