"""Two synthetic snapshots and the expected digest after loading both."""

from tests.builders import HEADER

# Covers a duplicate key, two sites on one date, counties outside the watchlist, an empty site name
# and four rejected records.
FIRST_SNAPSHOT = f"""{HEADER}
2024-09-01,Alpha,King,sars-cov-2,N1,100,2024-09-10 08:00:00.000000
2024-09-05,Alpha,King,sars-cov-2,N1,150.5,2024-09-10 08:00:00.000000
2024-09-05,Alpha,King,sars-cov-2,N1,999,2024-09-10 08:00:00.000000
2024-09-05,Alpha,King,RSV,N,40,2024-09-10 08:00:00.000000
2024-09-03,Beta,Pierce,FLUAV,M,10,2024-09-10 08:00:00.000000
2024-09-06,Beta,Pierce,FLUAV,M,30,2024-09-10 08:00:00.000000
2024-09-06,"Gamma, North",Pierce,FLUAV,M,70,2024-09-10 08:00:00.000000
2024-09-06,Delta,Spokane,RSV,N,5,2024-09-10 08:00:00.000000
2024-09-07,Alpha,king,RSV,N,1,2024-09-10 08:00:00.000000
2024-09-07,,Pierce,RSV,N,12345678.5,2024-09-10 08:00:00.000000
2024-09-07,Beta,Pierce,FLUBV,NS1,,2024-09-10 08:00:00.000000
09/07/2024,Beta,Pierce,RSV,N,3,2024-09-10 08:00:00.000000
2024-09-08,Beta,Pierce,RSV,N,3
2024-09-09,Beta,Pierce,RSV,N,3,2024-09-10 08:00:00.000000,extra
"""

# Covers a revision, a new sample, a late-arriving sample and a correction to a rejected record.
SECOND_SNAPSHOT = f"""{HEADER}
2024-09-05,Alpha,King,sars-cov-2,N1,175,2024-09-17 08:00:00.000000
2024-09-12,Alpha,King,sars-cov-2,N1,120,2024-09-17 08:00:00.000000
2024-08-20,Alpha,King,RSV,N,25,2024-09-17 08:00:00.000000
2024-09-07,Beta,Pierce,FLUBV,NS1,0,2024-09-17 08:00:00.000000
"""

EXPECTED_DIGEST = """Latest respiratory illness wastewater data:
**Pierce County - FLUAV**: 30 (Some(-40.0)) on 2024-09-06
**Pierce County - FLUBV**: 0 (None) on 2024-09-07
**Pierce County - RSV**: 12345678.5 (None) on 2024-09-07
**Pierce County - sars-cov-2**: No data available.
**King County - FLUAV**: No data available.
**King County - FLUBV**: No data available.
**King County - RSV**: 40 (Some(15.0)) on 2024-09-05
**King County - sars-cov-2**: 120 (Some(-30.5)) on 2024-09-12"""
