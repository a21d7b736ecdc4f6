"""Plan video processing from media tool output: cuts, blurs, transcripts, scripts, thumbnails and timelines.

These jobs write their plans as tables. Downstream tools read them and handle media decoding and encoding.
"""
