"""Two small synthetic feeds with hand-computed expected results."""

# Covers a whitespace-padded ID (m3), a missing and a malformed value (m5), a resent row that fills
# only the missing score (m6), a match with no away team (m7) and duplicate team names (C and D).
TEAM_CSV = """\
event_id,league_id,season_id,season_name,team_id,team_name,team_qualifier,event_status,score,\
ball_possession,shots_total,chances_created
m1,L1,S1,24/25,A,Alba,home,closed,2,60,10,4
m1,L1,S1,24/25,B,Brisa,away,closed,1,40,5,2
m2,L1,S1,24/25,B,Brisa,home,closed,0,55,8,2
m2,L1,S1,24/25,A,Alba,away,closed,3,45,12,4
 m3 ,L1,S1,2024-25,A,Alba,home,closed,1,52,9,4
m3,L1,S1,24/25,B,Brisa,away,closed,1,48,7,2
m4,L1,S2,25/26,C,Costa,home,closed,2,50,11,4
m4,L1,S2,25/26,A,Alba,away,closed,0,50,6,4
m5,L1,S2,25/26,A,Alba,home,closed,4,65,15,NA
m5,L1,S2,25/26,B,Brisa,away,closed,0,35,n.d.,2
m6,L1,S2,25/26,D,Costa,home,closed,1,47,8,1
m6,L1,S2,25/26,A,Alba,away,closed,,53,10,4
m6,L1,S2,25/26,A,Alba,away,closed,2,99,10,4
m7,L1,S2,25/26,B,Brisa,home,postponed,1,58,9,2
"""

# Covers conflicting names (A and p1), a transfer (p1), duplicate player names (p2 and p3), a key
# resent with a different team (m1, p2), an unknown match (m9) and a slug containing a digit.
PLAYER_CSV = """\
event_id,team_id,team_name,player_id,player_name,starter,position,score,assists,passes_3rd_zone
m1,A,Alba CF,p1,Ana,true,FW,2,0,11
m1,A,Alba,p2,Bo,true,MF,0,2,
m2,A,Alba,p1,Ana M.,true,FW,1,1,9
m4,C,Costa,p1,Ana,false,FW,2,,4
m2,A,Alba,p3,Bo,true,DF,1,1,x
m1,B,Brisa,p2,Bo,true,MF,5,5,7
m9,E,Eco,p4,Cy,true,FW,9,9,9
"""

ROW_COUNTS = [1, 2, 5, 4, 7, 6, 50, 13]

TEAM_HEADER = (
    "event_id,league_id,season_id,season_name,team_id,team_name,team_qualifier"
)
PLAYER_HEADER = "event_id,team_id,team_name,player_id,player_name"
