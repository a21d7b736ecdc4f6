"""Reference models for the jobs that plan video processing."""

import hashlib
import math
import re
from difflib import SequenceMatcher
from itertools import accumulate, count

from tests.models.basics import (
    WHITESPACE_PATTERN,
    parse_decimal,
    default,
    get_nested,
    distinct,
    parse_json_object,
    kinds,
    lines,
    model,
    select_columns,
    stem,
    titled,
    trim,
    words,
)

# PII patterns for OCR text, followed by the stop words and priority keywords for headlines.
OCR_PII_PATTERNS = {
    "email": r"(?i)[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}",
    "phone": r"\+?\d[\d\-\s]{7,}\d",
    "id": r"(?i)(?:PAN|AADHAAR|PASSPORT|SSN|EMPID)\s*[:\-]?\s*[A-Z0-9\-]{4,}",
}
STOP_WORDS = "the a an and or to for of in on with using from by how what why this that your you my is are be".upper().split()
PRIORITY_KEYWORDS = (
    "n8n youtube automation ai agent workflow fastapi aws".upper().split()
)


def parse_probe_metadata(file):
    report = parse_json_object(file["probe"])
    seconds = parse_decimal(str(get_nested(report, "format.duration")))
    streams = get_nested(report, "streams", list) or []
    video_stream, audio_stream = (
        next((s for s in streams if get_nested(s, "codec_type") == kind), None)
        for kind in ("video", "audio")
    )
    parts = [
        parse_decimal(part)
        for part in str(
            get_nested(video_stream, "r_frame_rate")
            or get_nested(video_stream, "avg_frame_rate")
        ).split("/")
    ]
    fps = parts[0] / parts[1] if len(parts) == 2 and all(parts) else 0
    return (
        file
        | dict(report=report, picture=video_stream, sound=audio_stream)
        | {
            "fps": video_stream and (fps if 0 < fps <= 240 else 30),
            "duration": seconds if seconds and seconds > 0 else None,
        }
    )


def parse_int(value):
    return int(value) if re.fullmatch("-?[0-9]+", str(value)) else None


def parse_intervals(file, kind):
    def iter_timestamps(boundary):
        for line in lines(file[f"{kind}_log"]):
            rest = line.partition(f"{kind}_{boundary}:")[2]
            text = (
                "".join(words(rest)[:1])
                if kind == "black"
                else rest.partition("|")[0] if boundary == "end" else rest
            )
            if parse_decimal(text) is not None:
                yield parse_decimal(text)

    return list(zip(iter_timestamps("start"), iter_timestamps("end")))


def keeps(video):
    duration, starts, ends = video["duration"], [], []
    for start, end in sorted(
        parse_intervals(video, "silence") + parse_intervals(video, "black")
    ):
        if ends and start <= ends[-1] + 0.001:
            ends.append(max(ends.pop(), end))
        else:
            starts, ends = [*starts, start], [*ends, end]
    gaps = [
        (start - prev_end, max(0.0, prev_end - 0.1), max(prev_end, start - 0.1))
        for prev_end, start in zip([0.0, *ends], starts)
    ]
    gaps += [(duration - end, end + 0.1, duration) for end in ends[-1:]]
    spans = [
        (max(start, 0.0), min(end, duration))
        for gap, start, end in gaps
        if min(gap, end - start) > 0.25
    ]
    spans = [(start, end) for start, end in spans if start < end] or [
        (0.0, min(2.0, duration) if starts else duration)
    ]
    offsets = list(accumulate((end - start for start, end in spans), initial=0.0))
    return [
        select_columns(
            video,
            "media_id",
            keep_no=index + 1,
            start_s=start,
            end_s=end,
            offset=offsets[index],
            total=offsets[-1],
        )
        for index, (start, end) in enumerate(spans)
    ]


def make_span_id(line):
    return f"{line['frame_path']}#{line['line_no']}"


def format_transcript(transcript_words):
    text = ""
    for word in transcript_words:
        separator = (
            ""
            if not text or word[0] in ",.!?;:"
            else "\n" if text[-1] in ".!?\u0964" else " "
        )
        text += separator + word
    return text


def merge_segment_texts(texts):
    merged, segments_used, words_removed = [], 0, 0
    for segment in map(words, texts):
        overlap = max(
            n
            for n in range(min(12, len(merged), len(segment)) + 1)
            if merged[len(merged) - n :] == segment[:n]
        )
        merged += segment[overlap:]
        segments_used = segments_used + (overlap < len(segment))
        words_removed = words_removed + overlap
    return dict(
        segments_used=segments_used,
        words_removed=words_removed,
        transcript=format_transcript(merged),
    )


def extract_speech_texts(segments):
    return [
        segment["text"]
        for segment in segments
        if not (segment["no_speech_prob"] or 0) > 0.75
    ]


def cue(cue_number, start_ms, end_ms, text):
    timestamps = [
        f"{ms // 3600000:02}:{ms // 60000 % 60:02}:{ms // 1000 % 60:02},{ms % 1000:03}"
        for ms in (start_ms, end_ms)
    ]
    return "\n".join(
        [
            str(cue_number),
            " --> ".join(timestamps),
            *filter(None, text.split("\n")),
            "",
            "",
        ]
    )


def to_milliseconds(seconds):
    return math.floor(seconds * 1000 + 0.5)


def similarity_ratio(left, right):
    """Return difflib's similarity ratio, or 0 if its quick upper bounds already rule out a near-duplicate."""
    matcher = SequenceMatcher(None, left, right, autojunk=False)
    return (
        matcher.ratio()
        if matcher.real_quick_ratio() >= 0.85 and matcher.quick_ratio() >= 0.85
        else 0.0
    )


def compute_speech_rate(script, seconds):
    wpm = sorted([110, math.floor(len(words(script)) / max(1, seconds) * 60), 200])[1]
    return dict(
        words=len(words(script)),
        seconds=seconds,
        wpm=wpm,
        rate=math.floor(180 * (wpm / 160)),
    )


def find_violations(request):
    ranges = dict(
        noise_no=(0, 2**31 - 1), sample_every=(0.2, 5), scene_sensitivity=(0.05, 0.9)
    )
    ranges |= dict(target_seconds=(20, 900), min_line_len=(3, 50), max_lines=(4, 40))
    is_valid = {
        name: low <= default(request[name], low) <= high
        for name, (low, high) in ranges.items()
    }
    is_valid["script"] = len(request["script"] or "") >= 10
    is_valid["tell_mode"] = request["tell_mode"] in (None, "story", "script")
    return sorted(name for name in is_valid if not is_valid[name])


def extract_topic(script):
    if label_match := re.search(
        f"(?im)^{WHITESPACE_PATTERN}*(title|topic){WHITESPACE_PATTERN}*:{WHITESPACE_PATTERN}*(.+?){WHITESPACE_PATTERN}*$",
        script,
    ):
        return dict(topic=trim(label_match[2]), origin="label")
    candidates = [
        dict(topic=trim(line[:140]), origin="first_line")
        for line in map(trim, lines(script))
        if len(line) > 6
    ]
    return (
        candidates[0]
        if candidates
        else dict(topic="YouTube Automation Tutorial", origin="default")
    )


def resolve_mode(request):
    mode = trim(request["cut_mode"] or "none").lower()
    return "none" if mode == "default" else mode


def muxed_duration(request, video_duration, audio_duration):
    return (
        video_duration
        if resolve_mode(request) == "none"
        else min(video_duration, audio_duration)
    )
