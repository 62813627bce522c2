"""Command line for the folder-to-folder batch jobs.

    python -m tessera.cli word-count INPUT OUTPUT --reducers 8
    python -m tessera.cli avg-temperature INPUT OUTPUT --reducers 8
    python -m tessera.cli weather-monthly INPUT OUTPUT

INPUT is a folder (or glob) of raw text files; OUTPUT is replaced, except for
``weather-monthly``, which refuses to overwrite an existing folder.
"""

from __future__ import annotations

import argparse

from tessera.plans import text, weather
from tessera.session import build_session
from tessera.sources.text import read_text_folder_lines, read_text_folder_offsets

LINE_JOBS = {
    "word-count": text.word_count_to_text,
    "word-length-count": text.word_length_count_to_text,
    "avg-word-length": text.avg_word_length_to_text,
    "avg-word-length-truncated": text.avg_word_length_truncated_to_text,
}
WEATHER_JOBS = {
    "avg-temperature": weather.avg_temperature_to_text,
    "max-temperature": weather.max_temperature_to_text,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera")
    parser.add_argument("job", choices=sorted([*LINE_JOBS, *WEATHER_JOBS, "inverted-index-offsets",
                                               "word-pairs", "weather-monthly"]))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--reducers", type=int, default=text.DEFAULT_REDUCERS)
    args = parser.parse_args(argv)
    spark = build_session(f"tessera-{args.job}")
    if args.job in LINE_JOBS:
        LINE_JOBS[args.job](read_text_folder_lines(spark, args.input), args.output, args.reducers)
    elif args.job == "inverted-index-offsets":
        text.inverted_index_offsets_to_text(read_text_folder_offsets(spark, args.input), args.output, args.reducers)
    elif args.job == "word-pairs":
        text.word_pairs_to_text(read_text_folder_lines(spark, args.input), args.output)
    elif args.job in WEATHER_JOBS:
        WEATHER_JOBS[args.job](weather.read_weather_folder(spark, args.input), args.output, args.reducers)
    else:
        weather.monthly_average_to_tuples(weather.read_weather_folder(spark, args.input), args.output)


if __name__ == "__main__":
    main()
