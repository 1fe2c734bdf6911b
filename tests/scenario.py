"""Synthetic hospital data: two weekly files and one quality file, small enough to verify by hand."""

from datetime import date
from pathlib import Path

from bedledger.schemas import FEED_MEASURES, POINT

FIRST_WEEK = date(2022, 9, 23)
SECOND_WEEK = date(2022, 9, 30)
QUALITY_DAY = "2022-10-01"

_WEEKLY_HEADER = ",".join(
    ["hospital_pk,collection_week,hospital_name,address,city,fips_code,zip", POINT]
    + list(FEED_MEASURES.values())
)
FILES = {
    "weekly/2022-09-23.csv": f"""{_WEEKLY_HEADER}
010001,9/23/22,ALPHA,1 A ST,AVON,01001,36301,POINT (-85.5 31.25),100,10,7,4,8,6,10,2
010002,9/23/22,ST MARY'S,2 B ST,BATH,01003,35957,POINT (-86.25 34.5),200,20,7,8,16,12,30,4
01000F,9/23/22,GAMMA,3 C ST,CODY,42003,15213,,50,-999999,7,-999999,4,2,5,1
010004,9/23/22,DELTA,4 D ST,DOVER,42005,16201,POINT (180 40),80,8,7,2,4,2,6,1
010005,9/23/22,EPSILON,5 E ST,ERIE,42049,16501,POINT (-80 42),40,4,7,1,2,1,3,0
""",
    "weekly/2022-09-30.csv": f"""{_WEEKLY_HEADER}
010001,9/30/22,ALPHA GENERAL,,AVON,01001,36301,POINT (-85.5 31.25),100,10,7,5,8,6,18,2
010002,9/30/22,ST MARY'S,9 NEW ST,BATH,01003,35957,POINT (-86.25 90),200,20,7,9,16,12,22,4
01000F,9/30/22,GAMMA,3 C ST,CODY,42003,15213,,50,-999999,7,-999999,4,2,-999999,1
010004,9/30/22,DELTA,4 D ST,DOVER,42005,16201,POINT (-79.5 40.75),80,8,7,2,4,2,6,1
010005,9/30/22,EPSILON,5 E ST,ERIE,42049,16501,POINT (-80 42),40,4,7,2,2,1,4,0
010006,9/30/22,ZETA,6 F ST,FORD,42007,15001,POINT (-80.25 40.5),abc,6,7,1,2,1,2,0
""",
    f"quality/{QUALITY_DAY}.csv": """\
Facility ID,Hospital Type,Hospital Ownership,Emergency Services,County Name,State,\
Hospital overall rating
010001,Acute Care,Government,Yes,NORTH,AL,3
010002,Acute Care,Private,No,SOUTH,AL,5
01000F,Critical Access,Private,Yes,EAST,PA,Not Available
010007,Acute Care,Private,Yes,WEST,PA,0
""",
}


def write_inbox(inbox: Path) -> list[str]:
    """Write the files and return their paths in load order."""
    for name, text in FILES.items():
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_text(text)
    return [str(inbox / name) for name in FILES]
